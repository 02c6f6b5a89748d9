"""Schemas of the tables that the library reads and writes.

The first column of each stored table is a surrogate key. A child table references its parent
through a foreign key with the same name as the parent's id column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
ACCOUNT = DecimalType(18, 0)

# Default maximum length of a string column in characters, and per-column overrides.
TEXT_LENGTH = 255
SHORT_TEXT_LENGTHS = {"creator": 50, "editor": 50}


def get_max_text_length(field: StructField) -> int | None:
    """Return a string column's character limit, which ``max_length`` metadata can override."""
    if not isinstance(field.dataType, StringType):
        return None
    return field.metadata.get(
        "max_length", SHORT_TEXT_LENGTHS.get(field.name, TEXT_LENGTH)
    )


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_AUDIT_COLUMNS = {
    "created_at": TIME,
    "creator": TEXT,
    "edited_at": TIME,
    "editor": TEXT,
}

_NUMBERED_DOCUMENT_COLUMNS = {
    "source_id": BIGINT,
    "doc_num": BIGINT,
    "doc_state": TEXT,
    "issued_at": TIME,
    "station": INT,
    "payer_code": INT,
    "total": DOUBLE,
}

STORED_TABLES = {
    "waybills": build_schema(
        waybill_id=BIGINT,
        source_id=BIGINT,
        wagon_count=INT,
        doc_num=TEXT,
        doc_state=TEXT,
        load_status=TEXT,
        accepted_at=TIME,
        opened_at=TIME,
        arrived_at=TIME,
        released_at=TIME,
        due_at=TIME,
        request_num=BIGINT,
        request_source_id=BIGINT,
        consignor_rail_code=INT,
        consignor_code=INT,
        consignor=TEXT,
        consignee_rail_code=INT,
        consignee_code=INT,
        consignee=TEXT,
        dep_station=INT,
        dest_station=INT,
        port_code=INT,
        cargo_code=INT,
        weight_kg=INT,
        own_type=INT,
        owner_code=INT,
        owner_name=TEXT,
        dep_account=ACCOUNT,
        dep_tariff=DOUBLE,
        dep_vat=DOUBLE,
        dest_account=ACCOUNT,
        dest_tariff=DOUBLE,
        dest_vat=DOUBLE,
        issued_at=TIME,
        **_AUDIT_COLUMNS,
    ),
    "wagons": build_schema(
        wagon_id=BIGINT,
        waybill_id=BIGINT,
        wagon_num=INT,
        wagon_type=INT,
        load_kg=INT,
        own_type=INT,
        owner_code=INT,
        owner_name=TEXT,
        supplier_code=INT,
        contract_num=INT,
        customer_code=INT,
        siding_num=INT,
        seller_code=INT,
        order_num=INT,
        resale=BOOLEAN,
        buyer_code=INT,
        chosen=BOOLEAN,
        **_AUDIT_COLUMNS,
    ),
    "statements": build_schema(statement_id=BIGINT, **_NUMBERED_DOCUMENT_COLUMNS),
    "statement_charges": build_schema(
        charge_id=BIGINT, statement_id=BIGINT, charge_type_id=BIGINT, amount=DOUBLE
    ),
    "charge_cards": build_schema(card_id=BIGINT, **_NUMBERED_DOCUMENT_COLUMNS),
    "transport_requests": build_schema(
        request_id=BIGINT,
        **_NUMBERED_DOCUMENT_COLUMNS,
        planned_wagons=INT,
        planned_kg=INT,
    ),
}

PARENT_TABLES = {"wagons": "waybills", "statement_charges": "statements"}

# String columns of the staging tables. Except for the fees, each is named after its target column.
WAYBILL_CELLS = (
    "doc_num",
    "dep_station",
    "issued_at",
    "source_id",
    "doc_state",
    "wagon_count",
    "accepted_at",
    "arrived_at",
    "released_at",
    "due_at",
    "request_num",
    "consignor_code",
    "consignor",
    "consignee_code",
    "consignee",
    "dest_station",
    "cargo_code",
    "weight_kg",
    "dep_account",
    "dep_tariff",
    "dep_vat",
    "dest_account",
    "dest_tariff",
    "dest_vat",
)
WAGON_CELLS = ("wagon_num", "load_kg", "own_type", "owner_code", "owner_name", "resale")
STATEMENT_CELLS = (
    "doc_num",
    "issued_at",
    "source_id",
    "station",
    "payer_code",
    "total",
)
FEE_CELLS = (
    "use_fee",
    "shunting_fee",
    "supply_fee",
    "track_fee",
    "penalty_fee",
    "extra_use_fee",
)


def _build_staging_schema(*text_cols: str) -> StructType:
    return build_schema(
        line_id=BIGINT,
        batch_id=BIGINT,
        staged_at=TIME,
        **dict.fromkeys(text_cols, TEXT),
    )


TABLES = {
    **STORED_TABLES,
    "staged_waybills": _build_staging_schema(*WAYBILL_CELLS, *WAGON_CELLS),
    "staged_statements": _build_staging_schema(
        *STATEMENT_CELLS, *FEE_CELLS, "doc_state"
    ),
    "report_files": build_schema(
        file_id=BIGINT,
        src_table=TEXT,
        file_name=TEXT,
        received_at=TIME,
        file_bytes=BinaryType(),
    ),
    "mapping_rules": build_schema(
        rule_id=BIGINT,
        src_table=TEXT,
        src_field=TEXT,
        dst_table=TEXT,
        dst_field=TEXT,
        parent_table=TEXT,
        is_key=BOOLEAN,
        is_update=BOOLEAN,
        version_role=ShortType(),
        charge_type_id=BIGINT,
    ),
    "waybill_corrections": build_schema(
        correction_id=BIGINT,
        line_id=BIGINT,
        column_name=TEXT,
        new_value=TEXT,
        corrected_at=TIME,
    ),
    "charge_types": build_schema(charge_type_id=BIGINT, charge_name=TEXT),
    "change_log": build_schema(
        change_version=BIGINT,
        table_name=TEXT,
        row_id=BIGINT,
        operation=TEXT,
        run_id=BIGINT,
        changed_at=TIME,
    ),
}
