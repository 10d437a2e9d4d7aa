"""Small hand-built retail tables for tests; unspecified columns are NULL."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from merchspark.sources.schemas import SCHEMAS
from merchspark.sources.tables import RetailTables

AS_OF = date(2016, 6, 7)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    for r in rows:
        unknown = set(r) - set(schema.fieldNames())
        assert not unknown, f"{name}: unknown columns {unknown}"
    data = []
    for r in rows:
        values = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal":
                v = money(v)
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)


def tables(spark, **rows: list[dict]) -> RetailTables:
    return RetailTables.from_frames(spark, **{n: frame(spark, n, r) for n, r in rows.items()})


def store(store_id: int, **kw) -> dict:
    """A comparable store of the reporting group unless overridden."""
    base = dict(
        store_id=store_id, store_name=f"S{store_id}", loc_type="STORE", comp_flg="G", comp_type=1,
        store_grp_all_id=1000, open_date=date(2000, 1, 1),
    )
    base.update(kw)
    return base


def dc(store_id: int) -> dict:
    return store(store_id, loc_type="DC", comp_flg=None, comp_type=1, store_grp_all_id=2000)


def item(item_id: int, **kw) -> dict:
    base = dict(
        item_id=item_id, title=f"TITLE {item_id}", prod_code=1, prod_dept_id=117, grp_dept_id=5,
        prod_cat1_key=10, prod_cat2_key=100, status="A", availability="AVAILABLE", returnable=1,
        cost=1, buy_vendor_id=1, mfr_id=1, barcodes=[],
    )
    base.update(kw)
    return base


def rows_of(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]
