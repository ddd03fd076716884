"""Table access: broadcast bounds of lookups and trimming of codes on load."""

from __future__ import annotations

from stockrecon.sources.tables import Tables
from tests.builders import frame


def test_lookups_are_broadcast_only_within_row_and_byte_bounds(spark):
    products = frame(spark, "product", [{"product": f"P{i}", "description": "X" * 100} for i in range(20)])
    assert Tables.from_frames(spark, product=products).is_small("product")
    assert not Tables(spark, overrides={"product": products}, max_broadcast_rows=10).is_small("product")
    assert not Tables(spark, overrides={"product": products}, max_broadcast_bytes=1000).is_small("product")


def test_codes_lose_trailing_blanks_on_load_when_asked(spark, data_root):
    raw = Tables.from_dir(spark, str(data_root / "sf0.001"))
    trimmed = Tables.from_dir(spark, str(data_root / "sf0.001"), trim_codes=True)
    assert raw.product_xref.where("legacy_product <> rtrim(legacy_product)").count() > 0
    assert trimmed.product_xref.where("legacy_product <> rtrim(legacy_product)").count() == 0
    assert trimmed.ledger.count() == raw.ledger.count()
