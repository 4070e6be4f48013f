"""Round trips through the CSV and JSON writers."""

import json
import os

import pytest

from revmine.plans import mining, reports
from revmine.sources.pairs import read_pair_csv, write_pair_csv
from revmine.sources.reports import read_json_report


def test_pair_csv_round_trip(spark, workdir):
    pairs = spark.createDataFrame([("u1", "b1"), ("u1", "b1"), ("u2", "b2")], "user_id string, business_id string")
    path = os.path.join(workdir, "pairs")
    write_pair_csv(pairs, path)
    write_pair_csv(pairs, path)
    first = sorted(open(os.path.join(path, f)).readline() for f in os.listdir(path) if f.startswith("part-"))
    assert all(line == "user_id,business_id\n" for line in first if line)
    assert sorted(tuple(r) for r in read_pair_csv(spark, path).collect()) == sorted(tuple(r) for r in pairs.collect())


def test_review_summary_report(spark, sf001, workdir):
    path = os.path.join(workdir, "summary")
    rep = reports.write_review_summary(spark, sf001, path)
    assert read_json_report(path) == rep and set(rep) == {"A", "B", "C", "D", "E"}


def test_busy_business_report_round_trip(spark, sf001, workdir):
    for n_parts in (None, 15):
        path = os.path.join(workdir, f"busy{n_parts}")
        busy = reports.write_busy_business_report(spark, sf001, path, 10, n_parts)
        rep = read_json_report(path)
        assert sorted(map(tuple, rep["result"])) == sorted(tuple(r) for r in busy.collect())
        assert sum(rep["n_items"]) == len(rep["result"])
        assert len(rep["n_items"]) == rep["n_partitions"]
        if n_parts:
            assert rep["n_partitions"] == 15


def test_itemset_report_round_trip(spark, sf001, workdir):
    path = os.path.join(workdir, "itemsets")
    freq = reports.itemset_report(spark, sf001, 1, 8, 2, path)
    rep = read_json_report(path)
    by_size = {}
    for r in freq.collect():
        by_size.setdefault(r["size"], []).append(list(r["itemset"]))
    assert rep["Frequent Itemsets"] == [sorted(by_size[k]) for k in sorted(by_size)]
    cands = {tuple(x) for grp in rep["Candidates"] for x in grp}
    assert {tuple(x) for grp in rep["Frequent Itemsets"] for x in grp} <= cands


def test_category_ranking_report(spark, sf001, workdir):
    path = os.path.join(workdir, "cats")
    rep = reports.write_category_ranking(spark, sf001, path)
    assert read_json_report(path) == rep and len(rep["result"]) == 10


def test_command_line_jobs(spark, data_root, workdir):
    from revmine.cli import main
    small = os.path.join(data_root, "sf0.001")
    main(["review-summary", "--data-dir", small, "--output", os.path.join(workdir, "a")])
    main(["state-pairs", "--data-dir", small, "--output", os.path.join(workdir, "b")])
    main(["itemsets", "--data-dir", small, "--output", os.path.join(workdir, "c"), "--case", "2", "--s", "4"])
    assert set(read_json_report(os.path.join(workdir, "a"))) == {"A", "B", "C", "D", "E"}
    assert set(read_json_report(os.path.join(workdir, "c"))) == {"Candidates", "Frequent Itemsets"}
    assert read_pair_csv(spark, os.path.join(workdir, "b")).count() == mining.state_pairs_extract(spark, small).count()


def test_reports_as_single_files(spark, sf001, workdir):
    """Each report loads from one file and equals the one written as a folder."""
    for name, write in {"summary": reports.write_review_summary, "busy": reports.write_busy_business_report,
                        "itemsets": lambda spark, data, path: reports.itemset_report(spark, data, output_path=path)}.items():
        path = os.path.join(workdir, name)
        write(spark, sf001, path)
        write(spark, sf001, path + ".json")
        with open(path + ".json", encoding="utf-8") as one:
            report = json.load(one)
        folder = read_json_report(path)
        assert report.keys() == folder.keys() and report == read_json_report(path + ".json")
        assert name == "busy" or report == folder
        assert name != "busy" or sorted(report["result"]) == sorted(folder["result"])
        with pytest.raises(FileExistsError):
            write(spark, sf001, path + ".json")
    assert not [f for f in os.listdir(workdir) if "parts-" in f]
