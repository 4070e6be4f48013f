"""Command line: ``python -m revmine.cli <job> --data-dir DIR --output PATH [options]``.

Jobs: ``review-summary``, ``category-ranking``, ``busy-businesses``,
``itemsets``, ``state-pairs`` and ``active-user-itemsets``. Each reads the
tables in ``--data-dir`` and writes its report or CSV folder to
``--output``, replacing earlier output. ``load`` makes such tables from JSON
lines, stopword text and check-in CSV files.
"""

from __future__ import annotations

import argparse

from .plans import mining, reports
from .session import build_session
from .sources.files import load_files


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="revmine")
    p.add_argument("job", choices=["review-summary", "category-ranking", "busy-businesses", "itemsets",
                                   "state-pairs", "active-user-itemsets", "load"])
    p.add_argument("--data-dir")
    p.add_argument("--output", required=True)
    p.add_argument("--master", default=None)
    p.add_argument("--y", type=int, default=2018)
    p.add_argument("--m", type=int, default=10)
    p.add_argument("--n", type=int, default=10)
    p.add_argument("--n-partitions", type=int, default=None)
    p.add_argument("--case", type=int, default=1)
    p.add_argument("--s", type=int, default=None)
    p.add_argument("--k", type=int, default=10)
    p.add_argument("--state", default="NV")
    p.add_argument("--chunks", type=int, default=2)
    p.add_argument("--pairs-output", default=None)
    for name in ("reviews-json", "businesses-json", "stopwords-text", "pairs-csv", "review-lines", "delivery-lines"):
        p.add_argument(f"--{name}", default=None, help="input file or folder of the load job")
    a = p.parse_args(argv)
    if a.job != "load" and not a.data_dir:
        p.error("--data-dir is required")
    spark = build_session(a.master)
    if a.job == "load":
        load_files(spark, a.output, a.reviews_json, a.businesses_json, a.stopwords_text, a.pairs_csv,
                   a.review_lines, a.delivery_lines)
    elif a.job == "review-summary":
        reports.write_review_summary(spark, a.data_dir, a.output, a.y, a.m, a.n)
    elif a.job == "category-ranking":
        reports.write_category_ranking(spark, a.data_dir, a.output, a.n)
    elif a.job == "busy-businesses":
        reports.write_busy_business_report(spark, a.data_dir, a.output, a.n, a.n_partitions)
    elif a.job == "itemsets":
        if a.case not in (1, 2):
            raise SystemExit("--case must be 1 or 2")
        reports.itemset_report(spark, a.data_dir, a.case, 8 if a.s is None else a.s, a.chunks, a.output)
    elif a.job == "state-pairs":
        mining.state_pairs_extract(spark, a.data_dir, a.state, a.output)
    else:
        reports.active_user_itemset_report(spark, a.data_dir, a.state, a.k, 20 if a.s is None else a.s, a.chunks,
                                           a.pairs_output, a.output)


if __name__ == "__main__":
    main()
