"""Explicit schemas for the input tables and files. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
PACKS = DecimalType(18, 4)


def make_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _with_position_fields(schema: StructType) -> StructType:
    return StructType(
        make_schema(source_file=TEXT, row_pos=LONG).fields + schema.fields
    )


# Row lineage columns. Sorting by them restores the original export order.
POSITION_COLUMNS = ["source_file", "row_pos"]

DETAIL_COLUMNS = make_schema(
    alternatestorecode=TEXT,
    storecode=LONG,
    billdate=TEXT,
    billtime=TEXT,
    billseries=TEXT,
    billnumber=TEXT,
    salesmanname=TEXT,
    customercode=LONG,
    customername=TEXT,
    productcode=LONG,
    productname=TEXT,
    batch=TEXT,
    department=TEXT,
    promotionname=TEXT,
    quantity=DecimalType(18, 2),
    amount=MONEY,
    tax=MONEY,
    costofsale=MONEY,
    basevalue=MONEY,
)
ABSTRACT_COLUMNS = make_schema(
    alternatestorecode=TEXT,
    storecode=LONG,
    storename=TEXT,
    billdate=TEXT,
    billseries=TEXT,
    billnumber=TEXT,
    customercode=LONG,
    newcustomertype=TEXT,
    amount=MONEY,
)
DUMP_COLUMNS = StructType(
    DETAIL_COLUMNS.fields
    + [field for field in ABSTRACT_COLUMNS if field not in DETAIL_COLUMNS]
)
POLICY_COLUMNS = make_schema(
    storecode=LONG, productcode=LONG, minstock=LONG, maxstock=LONG
)

TABLE_SCHEMAS = {
    "sales_detail": _with_position_fields(DETAIL_COLUMNS),
    "sales_abstract": _with_position_fields(ABSTRACT_COLUMNS),
    "product_labels": make_schema(row_pos=LONG, productcode=LONG, mislabel=TEXT),
    "chronic_products": make_schema(row_pos=LONG, productcode=LONG, acutechronic=TEXT),
    "multivitamin_products": make_schema(productcode=LONG, productname=TEXT),
    "stock_policy": StructType(
        make_schema(row_pos=LONG).fields + POLICY_COLUMNS.fields
    ),
    "batch_stock": make_schema(
        storecode=LONG,
        storename=TEXT,
        alternatestorecode=TEXT,
        productcode=LONG,
        productname=TEXT,
        batchdescription=TEXT,
        expirydate=TEXT,
        department=TEXT,
        productclass=TEXT,
        stock=LONG,
        itemcost=MONEY,
    ),
    "ledger_rows": _with_position_fields(make_schema(cells=ArrayType(TEXT))),
    "book_masters": make_schema(
        entry_no=LONG,
        master_kind=TEXT,
        entry_name=TEXT,
        entry_value=TEXT,
        exported_on=DATE,
    ),
    "posting_log": make_schema(
        attempt_id=LONG,
        doc_kind=TEXT,
        doc_number=TEXT,
        attempted_at=TIMESTAMP,
        http_status=IntegerType(),
        response_body=TEXT,
    ),
    "voucher_sheets": _with_position_fields(
        make_schema(
            vch_date=DATE,
            particulars=TEXT,
            unnamed_2=TEXT,
            unnamed_3=TEXT,
            vch_type=TEXT,
            vch_no=TEXT,
            debit=MONEY,
            credit=MONEY,
        )
    ),
    "landing_files": make_schema(
        file_path=TEXT, arrived_at=TIMESTAMP, file_bytes=BinaryType()
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def check_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in TABLE_SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
