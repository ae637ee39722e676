"""Manually maintained lookup tables for countries and product categories."""

from __future__ import annotations

from sparkmart.models.model import Layer, Model, define_table


def _define_lookup(name: str, description: str, key_column: str) -> Model:
    spec = define_table(name, description, [key_column], schema="lookups")
    return Model(spec, Layer.LOOKUP, [name], lambda df: df)


COUNTRY_CODES = _define_lookup(
    "country_codes", "One row per country served.", "country_code"
)
PRODUCT_CATEGORIES = _define_lookup(
    "product_categories", "One row per product category.", "category_code"
)
