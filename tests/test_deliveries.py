"""Test that ingestion never silently drops or duplicates data. All records are synthetic."""

from __future__ import annotations

import logging

from reelcart.plans import shop
from reelcart.ratings.deliveries import MovieTotals
from reelcart.ratings.strict import load_accepted_files
from reelcart.shop.exports import EXPORTS
from reelcart.shop.order_updates import StoredOrders
from reelcart.sources.tables import SCHEMAS
from tests.support import (
    append_table_file,
    make_df,
    rows_of,
    sorted_rows,
    table,
    text_lines,
)


def test_same_file_name_in_different_directories_is_not_deduplicated(spark, tmp_path):
    january = [(1, "jan", "ratings_1.txt", "1,1,4,0")]
    february = [
        (2, "feb", "ratings_1.txt", "2,1,2,0"),
        (3, "feb", "ratings_1.txt", "2,2,5,0"),
    ]
    totals = MovieTotals(spark, str(tmp_path))
    for batch in (january, january + february, february):
        totals.merge(table(spark, "text_lines", batch))
    assert sorted_rows(totals.read()) == [(1, 6.0, 2, 3.0, 1), (2, 5.0, 1, 5.0, 1)]


def test_all_rejected_files_are_reported(spark, tmp_path, caplog):
    lines_df = text_lines(spark, {f"{n}.txt": ["header"] for n in range(150)})
    with caplog.at_level(logging.WARNING, "reelcart"):
        load_result = load_accepted_files(lines_df, str(tmp_path))
    assert f"rejected files: 150, all named in {tmp_path}/rating_files" in caplog.text
    assert load_result.verdicts.dropna(subset="error").count() == 150


def test_reverted_order_is_marked_unchanged(spark, tmp_path):
    orders = StoredOrders(spark, str(tmp_path))
    orders.start_from(table(spark, "shop_orders", [(1, 10)]))
    for customer_id, expected_status in [
        (20, "updated"),
        (30, "updated"),
        (10, "unchanged"),
    ]:
        changes = [(1, 1, customer_id), (2, 2, customer_id)]
        orders.apply(
            make_df(spark, changes, f"line_id bigint, {SCHEMAS['shop_orders']}")
        )
        assert [row[-1] for row in sorted_rows(orders.read())] == [
            expected_status,
            "inserted",
        ]


def test_non_numeric_ids_are_audited_or_read_as_strings(spark, tmp_path, caplog):
    records = {
        "orders_csv": ["o1;c1;;", "7;1;soon;", "07;2"],
        "items_csv": ["o1;p1;s;1.00;2.00;"],
    }
    lines = [
        (directory, "a.csv", line)
        for directory, export in EXPORTS.items()
        for line in [export.header, *records.get(directory, [])]
    ]
    append_table_file(
        tmp_path, "text_lines", [(n, *line) for n, line in enumerate(lines)]
    )
    with caplog.at_level(logging.WARNING, "reelcart"):
        audit_rows = sorted_rows(shop.shop_export_audit(spark, str(tmp_path)))
    assert audit_rows == [
        ("customers_csv", 0, 0, 0, 0, 0, 0),
        ("items_csv", 1, 1, 2, 1, 0, 0),
        ("orders_csv", 3, 5, 3, 1, 1, 1),
        ("products_csv", 0, 0, 0, 0, 0, 0),
        ("reviews_csv", 0, 0, 0, 0, 0, 0),
    ]
    assert "items_csv: 2 values do not fit their type; 1 of 1 records" in caplog.text

    summary_df = shop.shop_analysis_run(
        spark, str(tmp_path), str(tmp_path / "out"), text_ids=True
    )
    assert rows_of(summary_df.filter("result = 'seller_ranking'")) == [
        ("seller_ranking", 1, 3)
    ]
    audit_df = spark.read.parquet(str(tmp_path / "out" / "shop_export_audit"))
    assert audit_df.filter("n_no_id > 0").isEmpty()
