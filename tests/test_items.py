"""Item reconciliation on hand-built cases: each rule, each quirk of the matching."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stockrecon.operators import items
from tests.builders import DAY, item_case, tables


def statuses(t, **kwargs):
    df = items.reconcile_items(t, "220", DAY, DAY, **kwargs)
    return sorted(r["status"] for r in df.collect())


def test_clean_item_is_ok(spark):
    assert statuses(item_case(spark)) == ["8"]


def test_unmapped_product_without_posting_is_status_1(spark):
    assert statuses(item_case(spark, xref=[], ledger=[])) == ["1"]


def test_wrong_product_wins_over_wrong_quantity(spark):
    t = item_case(spark, ledger=[{"target_product": "OTHER", "qty": 3.0}])
    assert statuses(t) == ["2"]


def test_two_full_postings_in_one_group_double_the_quantity(spark):
    t = item_case(spark, ledger=[{"record_no": 1}, {"record_no": 2}])
    assert statuses(t) == ["3"]


def test_two_halves_under_different_orders_give_two_mismatches(spark):
    t = item_case(
        spark,
        ledger=[
            {"record_no": 1, "qty": 5.0, "aux_qty": 1.0, "order_no": "A"},
            {"record_no": 2, "qty": 5.0, "aux_qty": 1.0, "order_no": "B"},
        ],
    )
    assert statuses(t) == ["3", "3"]


def test_item_text_01_and_1_both_match_and_duplicate(spark):
    t = item_case(spark, ledger=[{"record_no": 1, "item_text": "01"}, {"record_no": 2}])
    assert statuses(t) == ["7", "7"]


def test_duplicate_product_row_duplicates_the_item(spark):
    t = item_case(spark, product=[{}, {"description": "SAME CODE AGAIN"}])
    assert statuses(t) == ["7", "7"]


def test_same_document_and_item_in_both_directions_are_counted_apart(spark):
    t = tables(
        spark,
        inbound_header=[{}],
        outbound_header=[{"doc_key": "000000101"}],
        inbound_item=[{}],
        outbound_item=[{"doc_key": "000000101"}],
        move_type=[{}],
        product=[{}],
        product_xref=[{}],
        ledger=[{}],
    )
    assert statuses(t) == ["8", "8"]


@pytest.mark.parametrize(
    "posting",
    [
        {"posting_type": "498"},
        {"posting_type": "999"},
        {"reversed": "N"},
        {"reversed": None},
        {"deleted": "*"},
        {"link_key": "000000101-1"},
    ],
)
def test_posting_outside_item_scope_leaves_the_item_not_integrated(spark, posting):
    assert statuses(item_case(spark, ledger=[posting])) == ["4"]


@pytest.mark.parametrize("posting", [{"link_key": None}, {"branch": "0199"}])
def test_null_link_key_or_other_branch_still_match(spark, posting):
    assert statuses(item_case(spark, ledger=[posting])) == ["8"]


def test_null_ledger_second_quantity_reads_as_zero(spark):
    assert statuses(item_case(spark, ledger=[{"aux_qty": None}])) == ["5"]


def test_null_source_second_quantity_skips_its_rule(spark):
    assert statuses(item_case(spark, item=[{"aux_qty": None}])) == ["8"]


@pytest.mark.parametrize("issue_date", ["        ", "", "2025031X", "20250311"])
def test_blank_malformed_or_other_ledger_date_is_a_date_mismatch(spark, issue_date):
    assert statuses(item_case(spark, ledger=[{"issue_date": issue_date}])) == ["6"]


@pytest.mark.parametrize("qty, status", [(10.0004, "8"), (10.0006, "3"), (9.9995, "8")])
def test_ledger_rows_are_rounded_to_three_places_before_summing(spark, qty, status):
    assert statuses(item_case(spark, ledger=[{"qty": qty}])) == [status]


@pytest.mark.parametrize("ledger_key, status", [("ABC12  ", "8"), ("abc12", "8"), ("ÀBC12", "4")])
def test_document_keys_match_ignoring_case_and_trailing_blanks_not_accents(
    spark, ledger_key, status
):
    t = item_case(
        spark,
        header=[{"doc_key": "Abc12"}],
        item=[{"doc_key": "Abc12"}],
        ledger=[{"doc_key": ledger_key}],
    )
    assert statuses(t) == [status]


@pytest.mark.parametrize("item", [{"qty": Decimal("0.000")}, {"subitem_no": 1}])
def test_zero_quantity_or_sub_item_is_out_of_scope(spark, item):
    assert statuses(item_case(spark, item=[item])) == []


def test_outbound_only_direction_selects_nothing_unless_strict(spark):
    assert statuses(item_case(spark), direction="SAIDA") == []
    assert statuses(item_case(spark), direction="SAIDA", strict_direction=True) == []
    assert statuses(item_case(spark), direction="ENTRADA", strict_direction=True) == ["8"]


def test_unknown_branch_selects_nothing(spark):
    assert items.reconcile_items(item_case(spark), "999", DAY, DAY).count() == 0


def test_branch_with_trailing_blanks_and_either_code_is_selected(spark):
    t = item_case(spark, header=[{"branch": "220  "}])
    assert statuses(t) == ["8"]
    assert sorted(r.status for r in items.reconcile_items(t, "0103", DAY, DAY).collect()) == ["8"]


def test_aux_only_items_join_the_duplicate_count_when_asked(spark):
    t = item_case(
        spark,
        item=[{}, {"qty": Decimal("0.000"), "aux_qty": Decimal("2.000")}],
    )
    assert statuses(t) == ["8"]
    assert statuses(t, include_aux_only=True) == ["3", "7"]


def test_filters_apply_before_the_duplicate_count(spark):
    t = item_case(spark, item=[{}, {"item_no": 2}], ledger=[{}, {"record_no": 2, "item_text": "2"}])
    assert statuses(t, item_no="2") == ["8"]
    assert statuses(t, product="NOPE") == []


def test_worklist_lists_a_pair_once_even_with_an_ok_row(spark):
    t = item_case(spark, ledger=[{"record_no": 1, "item_text": "01"}, {"record_no": 2}])
    report = items.reconcile_items(t, "220", DAY, DAY)
    pairs = [tuple(r) for r in items.item_error_worklist(report).collect()]
    assert pairs == [("000000101", 1)]


def test_item_totals_label_and_parse_item_text(spark):
    t = tables(
        spark,
        ledger=[
            {"record_no": 1, "item_text": " 7 ", "posting_type": "501"},
            {"record_no": 2, "item_text": "", "posting_type": "003"},
            {"record_no": 3, "item_text": "x1"},
        ],
    )
    rows = {r["item_text"]: r for r in items.ledger_item_totals(t).collect()}
    assert rows[" 7"]["item_no"] == 7 and rows[" 7"]["label"] == "Requisição"
    assert rows[""]["item_no"] == 0 and rows[""]["label"] == "003"
    assert rows["x1"]["item_no"] is None and rows["x1"]["label"] == "Apontamento"


def test_blank_document_keys_still_match_each_other(spark):
    blank_doc = [{"doc_key": ""}]
    t = item_case(
        spark,
        header=blank_doc,
        item=blank_doc,
        ledger=[{"record_no": 1, "doc_key": "    "}, {"record_no": 2, "doc_key": "", "item_text": "9"}],
    )
    assert statuses(t) == ["8"]
    assert statuses(item_case(spark, ledger=[{"record_no": 1, "doc_key": "    "}])) == ["4"]


def test_many_copies_of_one_line_stay_whole_and_duplicate(spark):
    t = item_case(spark, item=[{}] * 50)
    assert statuses(t) == ["7"] * 50


def test_expanding_copies_repeats_rows_in_bounded_blocks(spark):
    df = spark.createDataFrame([("a", 1), ("b", items.COPY_BLOCK * 2 + 3), ("c", items.COPY_BLOCK)],
                               "k string, copies long")
    counts = {r["k"]: r["count"] for r in items.expand_copies(df, "copies").groupBy("k").count().collect()}
    assert counts == {"a": 1, "b": items.COPY_BLOCK * 2 + 3, "c": items.COPY_BLOCK}
