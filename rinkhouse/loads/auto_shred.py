"""Shred staged documents into tables under ``auto/`` using inferred schemas."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, inline

from rinkhouse.functions.json import JsonPath
from rinkhouse.operators.layouts import (
    TableLayout,
    infer_layouts,
    explode_layout_elements,
    shred_by_layout,
    find_unmapped_values,
)
from rinkhouse.operators.profile import format_json_path
from rinkhouse.operators.rows import union_all
from rinkhouse.operators.shred import parse_json_column
from rinkhouse.schemas import DOCUMENT_JSON_COLUMN
from rinkhouse.session import run_concurrently
from rinkhouse.sources.folders import materialize
from rinkhouse.sources.tables import Table, create_local_df
from rinkhouse.warehouse import Warehouse

DOCUMENT_KEY = "document_id"

_MAX_FOLDER_NAME_LENGTH = 200
_UNMAPPED_SCHEMA = {
    DOCUMENT_KEY: "bigint",
    "steps": "array<string>",
    "indexes": "array<int>",
    "value": "string",
}

# One row per column, plus one row per table with null column fields.
_CATALOG_SCHEMA = {
    "position": "int",
    "table_name": "string",
    "table_steps": "array<string>",
    "column_name": "string",
    "column_steps": "array<string>",
    "data_type": "string",
}
_COUNTS_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "table_rows": "bigint",
    "filled_rows": "bigint",
    "rescued_values": "bigint",
}


def auto_shred(warehouse: Warehouse) -> list[TableLayout]:
    """Shred the documents staged since the last run, adding tables and columns as needed.

    Each document is parsed once, and each child table is shredded from its parent's materialized
    arrays. Values that map to no column go to the table returned by `get_unmapped_table`.

    Each table only appends documents above its own high-water mark, and the root table is written
    last, so an interrupted run can be retried without duplicating rows.
    """
    existing_layouts = load_layouts(warehouse)
    root_tables = [
        get_auto_table(warehouse, layout)
        for layout in existing_layouts
        if not layout.steps
    ]
    documents = warehouse.read("staged_documents")
    parsed, document = parse_json_column(
        _filter_new_documents(documents, root_tables[0]) if root_tables else documents,
        DOCUMENT_JSON_COLUMN,
    )
    readable = parsed.filter(document.is_readable())
    values = materialize(
        readable.select(DOCUMENT_KEY, document.read("variant").alias("value")), "parsed"
    )
    layouts, all_mapped = infer_layouts(
        values, JsonPath("value"), DOCUMENT_KEY, existing_layouts
    )
    _save_layouts(warehouse, layouts)
    if not all_mapped:
        unmapped_table = get_unmapped_table(warehouse)
        unmapped_table.append(
            find_unmapped_values(
                _filter_new_documents(values, unmapped_table),
                JsonPath("value"),
                DOCUMENT_KEY,
                layouts,
            )
        )

    def shred_and_append(layout: TableLayout, df: DataFrame, value: JsonPath) -> None:
        children = [
            other for other in layouts if other.steps and other.parent == layout.steps
        ]
        shredded = shred_by_layout(df, value, DOCUMENT_KEY, layout, children)
        if children:
            shredded = materialize(shredded, "shredded")
            jobs = (
                partial(
                    shred_and_append,
                    child,
                    *explode_layout_elements(shredded, DOCUMENT_KEY, child),
                )
                for child in children
            )
            run_concurrently(warehouse.spark, *jobs)
        table = get_auto_table(warehouse, layout)
        table.append(_filter_new_documents(shredded, table))

    if layouts:
        shred_and_append(layouts[0], values, JsonPath("value"))
    return layouts


def get_unmapped_table(warehouse: Warehouse) -> Table:
    """Return the table of scalars under dynamic keys, with their path, array indexes and JSON."""
    return warehouse.table("auto_unplaced", _UNMAPPED_SCHEMA).create_if_absent()


def get_auto_table(warehouse: Warehouse, layout: TableLayout) -> Table:
    """Return a layout's table. A column is null in rows written before it was added."""
    schema = {
        DOCUMENT_KEY: "bigint",
        **dict.fromkeys(layout.indexes, "int"),
        **dict(layout.columns.values()),
        "rescued": "map<string,string>",
    }
    name_fits = len(layout.name) <= _MAX_FOLDER_NAME_LENGTH
    folder = (
        layout.name if name_fits else hashlib.sha256(layout.name.encode()).hexdigest()
    )
    return warehouse.table(f"auto/{folder}", schema).create_if_absent()


def load_layouts(warehouse: Warehouse) -> list[TableLayout]:
    """Load the previously inferred layouts from the catalog."""
    layouts: dict[str, TableLayout] = {}
    for row in sorted(_get_catalog_table(warehouse).read().collect()):
        layout = layouts.setdefault(
            row.table_name, TableLayout(row.table_name, tuple(row.table_steps))
        )
        if row.column_name:
            layout.columns[tuple(row.column_steps)] = (row.column_name, row.data_type)
    return list(layouts.values())


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Return each inferred column's JSON path, type, and total, non-null and rescued counts."""

    def count_column_values(layout: TableLayout) -> DataFrame:
        count_exprs = (
            f"struct('{layout.name}', '{name}', count(*), "
            f"count(`{name}`), count(rescued['{name}']))"
            for name, _ in layout.columns.values()
        )
        totals = expr(f"array({', '.join(count_exprs)})").alias("totals")
        df = get_auto_table(warehouse, layout).read()
        return df.agg(totals).select(inline("totals")).toDF(*_COUNTS_SCHEMA)

    table_counts = [
        count_column_values(layout)
        for layout in load_layouts(warehouse)
        if layout.columns
    ]
    json_path = format_json_path(concat("table_steps", "column_steps")).alias(
        "json_path"
    )
    catalog = (
        _get_catalog_table(warehouse)
        .read()
        .select("table_name", "column_name", json_path, "data_type")
    )
    all_counts = union_all(
        [create_local_df(warehouse.spark, [], _COUNTS_SCHEMA), *table_counts]
    )
    return catalog.join(all_counts, ["table_name", "column_name"])


def _get_catalog_table(warehouse: Warehouse) -> Table:
    return warehouse.table("auto_catalog", _CATALOG_SCHEMA).create_if_absent()


def _save_layouts(warehouse: Warehouse, layouts: list[TableLayout]) -> None:
    rows = []
    for layout in layouts:
        table_fields = (layout.name, layout.steps)
        rows.append((len(rows), *table_fields, None, None, None))
        for steps, (name, data_type) in layout.columns.items():
            rows.append((len(rows), *table_fields, name, steps, data_type))
    _get_catalog_table(warehouse).replace(
        create_local_df(warehouse.spark, rows, _CATALOG_SCHEMA).coalesce(1)
    )


def _filter_new_documents(documents: DataFrame, table: Table) -> DataFrame:
    max_id = (
        table.read().agg(F.max(DOCUMENT_KEY)).first()[0]
        if table.current_paths()
        else None
    )
    return documents if max_id is None else documents.filter(col(DOCUMENT_KEY) > max_id)
