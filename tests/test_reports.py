"""Tests for the CSV reports consumed by dashboards."""

from pairmill.plans.quality import export_quality
from pairmill.sources.reports import write_report
from pairmill.sources.tables import table_path
from tests.support import tables
from tests.support.results import (
    create_df,
    sort_rows,
    read_csv_report,
    collect_sorted_rows,
)


def test_report_is_single_file_and_preserves_edge_case_values(spark, tmp_path):
    rows = [
        ('a, "b"', 0.1 + 0.2),
        (" padded ", 1e-300),
        ("x\ny", None),
        ("", 1.0),
        (None, 2.0),
    ]
    report_df = create_df(spark, rows, "name string, value double")
    assert collect_sorted_rows(write_report(report_df, str(tmp_path))) == sort_rows(
        rows
    )
    assert [row["name"] for row in read_csv_report(tmp_path)] == sorted(
        name or "" for name, _ in rows
    )


def test_quality_export_writes_three_reports(spark, tmp_path):
    pairs = [
        ("1", "1", "ab", None, "", 1),
        ("1", "2", "", "😀", "", 1),
        ("2", "1", None, "xyz", "", None),
    ]
    dataset_path = tables.write_file(
        tmp_path / "pairs.parquet", "labelled_pairs", pairs
    )
    export_quality(spark, dataset_path, str(tmp_path))
    assert read_csv_report(tmp_path / "missingness") == [
        {"missing_query": "1", "missing_passage": "1", "missing_label": "1"}
    ]
    assert read_csv_report(tmp_path / "label_distribution") == [
        {"label": "", "count": "1"},
        {"label": "1", "count": "2"},
    ]
    assert read_csv_report(tmp_path / "text_length_stats") == [
        {
            "query_len_median": "0",
            "passage_len_median": "1",
            "query_len_mean": "1.0",
            "passage_len_mean": "2.0",
            "passage_len_max": "3",
        }
    ]


def test_empty_dataset_overwrites_export_with_zero_counts(
    spark, odd_dir, empty_dir, tmp_path
):
    for data_dir in (odd_dir, empty_dir):
        export_quality(spark, table_path(data_dir, "labelled_pairs"), str(tmp_path))
    assert [set(row.values()) for row in read_csv_report(tmp_path / "missingness")] == [
        {"0"}
    ]
    assert read_csv_report(tmp_path / "label_distribution") == []
