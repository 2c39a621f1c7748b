"""Declared star schema: tables, column types, keys and nullability.

A spec can be given as :data:`STAR_SCHEMA` below or in the JSON layout
``{"metadata": {"fact_table": {...}, "dimension_tables": [...]}}`` where each column has
``name``, ``type`` and optional ``primary_key``, ``nullable`` and ``foreign_key``
(``"table.column"``). A column without ``nullable`` is NOT NULL.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared tables of the sales star schema, dimensions before the fact table.
# Each column: (name, type, flags) where flags may hold "pk", "null" and "fk=table.column".
STAR_SCHEMA = {
    "product_dim": [
        ("product_id", "bigint", "pk"), ("product_name", "varchar", "null"), ("timestamp", "timestamp", "null"),
        ("is_active", "boolean", "null"), ("master_product_id", "bigint", "null"),
        ("effective_date", "timestamp", "null"), ("expiry_date", "timestamp", "null"),
    ],
    "state_dim": [
        ("state_id", "bigint", "pk"), ("state_name", "varchar", "null"), ("state_code", "bigint", "null"),
        ("timestamp", "timestamp", "null"), ("is_active", "boolean", "null"), ("master_state_id", "bigint", "null"),
        ("effective_date", "timestamp", "null"), ("expiry_date", "timestamp", "null"),
    ],
    "city_dim": [
        ("city_id", "bigint", "pk"), ("city_name", "varchar", "null"), ("is_capital", "boolean", "null"),
        ("timestamp", "timestamp", "null"), ("is_active", "boolean", "null"), ("master_branch_id", "bigint", "null"),
        ("effective_date", "timestamp", "null"), ("expiry_date", "timestamp", "null"),
    ],
    "branch_dim": [
        ("branch_id", "bigint", "pk"), ("branch_name", "varchar", "null"), ("is_main", "boolean", "null"),
        ("timestamp", "timestamp", "null"), ("is_active", "boolean", "null"), ("master_branch_id", "bigint", "null"),
        ("effective_date", "timestamp", "null"), ("expiry_date", "timestamp", "null"),
    ],
    "shopping_dim": [
        ("experience_id", "bigint", "pk"), ("shopping_experience", "varchar", "null"), ("is_active", "boolean", "null"),
        ("master_shopping_id", "bigint", "null"), ("effective_date", "timestamp", "null"),
        ("expiry_date", "timestamp", "null"),
    ],
    "payment_method_dim": [
        ("payment_id", "bigint", "pk"), ("payment_method", "varchar", "null"), ("timestamp", "timestamp", "null"),
        ("is_active", "boolean", "null"), ("master_payment_id", "bigint", "null"),
        ("effective_date", "timestamp", "null"), ("expiry_date", "timestamp", "null"),
    ],
    "sales_fact": [
        ("id", "bigint", "pk"), ("product_id", "bigint", "fk=product_dim.product_id"),
        ("quantity", "bigint", "null"), ("state_id", "bigint", "fk=state_dim.state_id"),
        ("city_id", "bigint", "fk=city_dim.city_id"), ("branch_id", "bigint", "fk=branch_dim.branch_id"),
        ("shopping_experience", "bigint", "fk=shopping_dim.experience_id"),
        ("payment_method", "bigint", "fk=payment_method_dim.payment_id"),
        ("total_amount", "decimal", "null"), ("timestamp", "timestamp", "null"),
    ],
}
FACT_TABLE = "sales_fact"

# Declared type names to Spark types. An unsized decimal keeps cents.
_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "varchar": T.StringType(),
    "text": T.StringType(),
    "string": T.StringType(),
    "decimal": T.DecimalType(10, 2),
    "numeric": T.DecimalType(10, 2),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    name = name.strip().lower()
    if name.startswith(("decimal(", "numeric(")):
        return T._parse_datatype_string(name.replace("numeric", "decimal"))
    if name.startswith("varchar("):
        return T.StringType()
    return _TYPES[name]


def from_metadata(doc: str | dict) -> dict:
    """Read the JSON layout (``metadata.fact_table`` / ``dimension_tables``) into spec form."""
    meta = (json.loads(doc) if isinstance(doc, str) else doc)["metadata"]
    spec = {}
    for table in [*meta["dimension_tables"], meta["fact_table"]]:
        cols = []
        for c in table["columns"]:
            flags = []
            if c.get("primary_key"):
                flags.append("pk")
            if c.get("nullable"):
                flags.append("null")
            if c.get("foreign_key"):
                flags.append(f"fk={c['foreign_key']}")
            cols.append((c["name"], c["type"], ",".join(flags)))
        spec[table["name"]] = cols
    return spec


def table_schema(spec: dict, table: str) -> T.StructType:
    """Spark schema of one declared table; nullability follows the declaration."""
    return T.StructType([
        T.StructField(name, spark_type(typ), "null" in flags.split(",")) for name, typ, flags in spec[table]
    ])


def creation_order(spec: dict) -> list[str]:
    """Tables in an order where every foreign key's target comes first."""
    deps = {t: {f.split("=", 1)[1].split(".")[0] for _, _, fl in cols for f in fl.split(",") if f.startswith("fk=")}
            for t, cols in spec.items()}
    order: list[str] = []
    while len(order) < len(spec):
        ready = [t for t in spec if t not in order and deps[t] <= set(order)]
        if not ready:
            raise ValueError("foreign keys form a cycle")
        order.extend(ready)
    return order


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types (missing ones null)."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])
