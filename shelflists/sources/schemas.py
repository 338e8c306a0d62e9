"""Schema definitions and validation for the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_FLAGS = dict.fromkeys(("opac_visible", "holdable", "circulate"), BooleanType())


class InvalidTableError(ValueError):
    """Raised when a source table has a schema mismatch or a primary key violation."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# An ``id`` column is the primary key. Other columns are nullable, and foreign keys may dangle.
SCHEMAS = {
    "org_unit": _schema(id=_ID, parent_ou=_ID),
    "copy_location": _schema(id=_ID, owning_lib=_ID, name=_TEXT, **_FLAGS),
    "usr": _schema(id=_ID, home_ou=_ID),
    "record_entry": _schema(id=_ID, marc=_TEXT),
    "call_number": _schema(id=_ID, record=_ID, owning_lib=_ID),
    "item_copy": _schema(
        id=_ID,
        call_number=_ID,
        circ_lib=_ID,
        location=_ID,
        circ_modifier=_TEXT,
        create_date=_TIME,
        **_FLAGS,
    ),
    "circulation": _schema(
        target_copy=_ID,
        circ_lib=_ID,
        xact_start=_TIME,
        checkin_scan_time=_TIME,
        usr=_ID,
        create_time=_TIME,
    ),
    "record_bucket": _schema(id=_ID, owner=_ID, description=_TEXT),
    "bucket_item": _schema(bucket=_ID, target_biblio_record_entry=_ID),
    "trigger_event": _schema(event_def=_ID, template_output=_ID, run_time=_TIME),
    "event_output": _schema(id=_ID, data=_TEXT),
}


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``InvalidTableError`` on missing columns or type mismatches. Allow extra columns."""
    types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in types:
            errors.append(f"column {field.name} is missing")
        elif types[field.name] != field.dataType:
            actual = types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise InvalidTableError(f"{table}: {'; '.join(errors)}")
