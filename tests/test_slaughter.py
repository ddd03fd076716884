"""Slaughter reconciliation and resend on hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockrecon import config
from stockrecon.operators import slaughter
from tests.builders import DAY, tables

DOC = "000000900"
LINK = f"{DOC}-1"


def case(spark, items=None, ledger=None, product_ref=None, move_type=None):
    """One slaughter document: a lot line (sub-item 0, 1 head) and its output (250 kg)."""
    return tables(
        spark,
        inbound_header=[{"doc_key": DOC, "move_type": "T817", "doc_no": "C1"}],
        inbound_item=items
        if items is not None
        else [
            {"doc_key": DOC, "subitem_no": 0, "product": "A1", "qty": Decimal("1.000")},
            {"doc_key": DOC, "subitem_no": 1, "product": "C1", "qty": Decimal("250.000")},
        ],
        product=[{"product": "A1", "description": "LOT"}, {"product": "C1", "description": "CUT"}],
        product_ref=product_ref if product_ref is not None else [{"product": "A1", "sex": None}],
        product_xref=[
            {"legacy_product": "A1", "target_product": "TA1"},
            {"legacy_product": "C1", "target_product": "TC1"},
        ],
        move_type=move_type
        if move_type is not None
        else [{"move_type": "T817", "profile": "ABT0103", "integrates": "S"}],
        ledger=ledger
        if ledger is not None
        else [
            {"record_no": 1, "link_key": LINK, "leg": "RE0", "posting_type": "501",
             "order_no": "OS1", "qty": 1.0, "unit": ""},
            {"record_no": 2, "link_key": LINK, "leg": "PR0", "order_no": "OS1", "qty": 250.0},
        ],
    )


def report(t):
    return slaughter.reconcile_slaughter(t, "0103", DAY, DAY)


def verdicts(t):
    return sorted((r["leg_label"], r["verdict"] or "") for r in report(t).collect())


def test_matching_pair_is_ok_with_labels_and_units(spark):
    rows = {r["leg_label"]: r for r in report(case(spark)).collect()}
    assert rows["REQUISIÇÃO"]["verdict"] == "OK" and rows["APONTAMENTO"]["verdict"] == "OK"
    assert rows["REQUISIÇÃO"]["unit"] == "CB" and rows["APONTAMENTO"]["unit"] == "KG"
    assert rows["REQUISIÇÃO"]["branch_label"] == "0103 - PARA DE MINAS"
    assert rows["APONTAMENTO"]["target_product"] == "TC1"
    assert rows["APONTAMENTO"]["issue_date"] == DAY


def test_missing_output_posting_is_pending_and_breaks_the_pair(spark):
    t = case(spark, ledger=[{"record_no": 1, "link_key": LINK, "leg": "RE0", "order_no": "OS1",
                             "qty": 1.0}])
    assert verdicts(t) == [("APONTAMENTO", "PENDENTE INTEGRACAO"), ("REQUISIÇÃO", "OP M.P <> OP P.A")]
    pending = [r for r in report(t).collect() if r["verdict"] == "PENDENTE INTEGRACAO"][0]
    assert pending["ledger_qty"] == 0.0 and pending["issue_date"] is None
    assert pending["target_product"] == "TC1" and pending["unit"] == "KG"


def test_legs_under_different_orders_are_both_unpaired(spark):
    t = case(spark, ledger=[
        {"record_no": 1, "link_key": LINK, "leg": "RE0", "order_no": "OS1", "qty": 1.0},
        {"record_no": 2, "link_key": LINK, "leg": "PR0", "order_no": "OS2", "qty": 250.0},
    ])
    assert [v for _, v in verdicts(t)] == ["OP M.P <> OP P.A"] * 2


def test_two_equal_outputs_posted_as_two_products_cross_match(spark):
    t = case(
        spark,
        items=[
            {"doc_key": DOC, "subitem_no": 0, "product": "A1", "qty": Decimal("1.000")},
            {"doc_key": DOC, "subitem_no": 1, "product": "C1", "qty": Decimal("125.000")},
            {"doc_key": DOC, "subitem_no": 2, "product": "C1", "qty": Decimal("125.000")},
        ],
        ledger=[
            {"record_no": 1, "link_key": LINK, "leg": "RE0", "order_no": "OS1", "qty": 1.0},
            {"record_no": 2, "link_key": LINK, "leg": "PR0", "order_no": "OS1", "qty": 125.0,
             "target_product": "TC1"},
            {"record_no": 3, "link_key": LINK, "leg": "PR0", "order_no": "OS1", "qty": 125.0,
             "target_product": "TC2"},
        ],
    )
    assert [v for _, v in verdicts(t)] == ["OP M.P <> OP P.A"] * 5


def test_totals_compare_at_four_decimals(spark):
    near = case(spark, ledger=[
        {"record_no": 1, "link_key": LINK, "leg": "RE0", "order_no": "OS1", "qty": 1.0},
        {"record_no": 2, "link_key": LINK, "leg": "PR0", "order_no": "OS1", "qty": 250.00004},
    ])
    off = case(spark, ledger=[
        {"record_no": 1, "link_key": LINK, "leg": "RE0", "order_no": "OS1", "qty": 1.0},
        {"record_no": 2, "link_key": LINK, "leg": "PR0", "order_no": "OS1", "qty": 250.0001},
    ])
    assert ("APONTAMENTO", "OK") in verdicts(near)
    assert ("APONTAMENTO", "QUANT. COM DIVERGECIA") in verdicts(off)


def test_zero_on_both_sides_has_no_verdict_and_is_not_resent(spark):
    t = case(
        spark,
        items=[
            {"doc_key": DOC, "subitem_no": 0, "product": "A1", "qty": Decimal("0.000")},
            {"doc_key": DOC, "subitem_no": 1, "product": "C1", "qty": Decimal("0.000")},
        ],
        ledger=[
            {"record_no": 1, "link_key": LINK, "leg": "RE0", "order_no": "OS1", "qty": 0.0},
            {"record_no": 2, "link_key": LINK, "leg": "PR0", "order_no": "OS1", "qty": 0.0},
        ],
    )
    assert verdicts(t) == [("APONTAMENTO", ""), ("REQUISIÇÃO", "")]
    assert slaughter.divergent_documents(report(t)).count() == 0
    assert slaughter.divergent_documents(report(t), only_divergent=False).count() == 1


def test_reversal_n_and_leg_pr1_still_count(spark):
    t = case(spark, ledger=[
        {"record_no": 1, "link_key": LINK, "leg": "RE0", "order_no": "OS1", "qty": 1.0,
         "reversed": "N"},
        {"record_no": 2, "link_key": LINK, "leg": "PR1", "order_no": "OS1", "qty": 250.0},
    ])
    assert [v for _, v in verdicts(t)] == ["OK", "OK"]


def test_reversed_or_deleted_postings_do_not_count(spark):
    t = case(spark, ledger=[
        {"record_no": 1, "link_key": LINK, "leg": "RE0", "order_no": "OS1", "qty": 1.0,
         "reversed": "S"},
        {"record_no": 2, "link_key": LINK, "leg": "PR0", "order_no": "OS1", "qty": 250.0,
         "deleted": "*"},
    ])
    assert [v for _, v in verdicts(t)] == ["PENDENTE INTEGRACAO"] * 2


def test_animal_sex_picks_the_cattle_product_on_the_lot_line(spark):
    for sex, product, text in [("M", "80", "BOVINO MACHO - ABATE"), ("f ", "90", "BOVINO FEMEA - ABATE"),
                               (None, "A1", "LOT")]:
        t = case(spark, product_ref=[{"product": "A1", "sex": sex}])
        totals = {r["leg"]: r for r in slaughter.slaughter_source_totals(t, "220", DAY, DAY).collect()}
        assert totals["RE0"]["legacy_product"] == product
        assert totals["RE0"]["description"] == text
        assert totals["PR0"]["legacy_product"] == "C1"
        assert totals["RE0"]["link_key"] == LINK


def test_resend_needs_the_integration_flag(spark):
    diverging = [{"record_no": 1, "link_key": LINK, "leg": "RE0", "order_no": "OS1", "qty": 9.0}]
    on = case(spark, ledger=diverging)
    off = case(spark, ledger=diverging,
               move_type=[{"move_type": "T817", "profile": "ABT0103", "integrates": "N"}])
    for t, expected in [(on, 1), (off, 0)]:
        docs = slaughter.divergent_documents(report(t))
        assert docs.count() == 1
        assert slaughter.resend_worklist(t, docs, "U1").count() == expected
    work = slaughter.resend_worklist(on, slaughter.divergent_documents(report(on)), "U1")
    row = work.collect()[0]
    assert (row["event_type"], row["text"]) == ("1", "Romaneio de Gado")
    when = dt.datetime(2026, 7, 1, 6, 0)
    event = slaughter.resend_events(work, config.OPERATION_REVERSE, when).collect()[0]
    assert (event["first_arg"], event["event_time"], event["operation"]) == (1, when, "16")
    line = slaughter.resend_audit_log(work, dry_run=True).collect()[0]["line"]
    assert line == f"TESTANDO REGISTRO: {DOC}-U1-ABT0103-1-Romaneio de Gado"


def test_audit_line_keeps_hyphens_of_empty_parts(spark):
    work = spark.createDataFrame(
        [("D1", None, "P", None, "T")], "doc_key string, user string, profile string, "
        "event_type string, text string"
    )
    assert slaughter.resend_audit_log(work).collect()[0]["line"] == "REENVIANDO REGISTRO: D1--P--T"


def test_cap_keeps_the_first_rows_in_report_order(spark):
    capped = slaughter.reconcile_slaughter(case(spark), "0103", DAY, DAY, cap=1).collect()
    assert len(capped) == 1 and capped[0]["leg_label"] == "REQUISIÇÃO"


def test_unpaired_orders_list_only_orders_without_exactly_two_rows(spark):
    t = case(spark, ledger=[
        {"record_no": 1, "link_key": LINK, "leg": "RE0", "order_no": "OS1", "qty": 1.0},
        {"record_no": 2, "link_key": LINK, "leg": "PR0", "order_no": "OS2", "qty": 250.0},
    ])
    rows = sorted(tuple(r) for r in slaughter.unpaired_production_orders(report(t)).collect())
    assert rows == [("OS1", 1, 1, 1), ("OS2", 1, 1, 1)]
    assert slaughter.unpaired_production_orders(report(case(spark))).count() == 0
