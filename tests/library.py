"""Test data builders for small library consortia. All names, titles and loans are synthetic."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelflists.catalog import ParquetCatalog
from shelflists.plans.builtin import ALL_TYPES
from shelflists.sources.schemas import SCHEMAS

AS_OF = datetime(2016, 7, 1)
JUNE = datetime(2016, 6, 20, 12)

# The default org hierarchy: a root, two systems and three branches.
ROOT, NORTH, SOUTH = 1, 10, 20
HILL, LAKE, PORT = 101, 102, 201

OPEN = {"opac_visible": True, "holdable": True, "circulate": True}


def marc(level="m", year=2016, title=None, author=None):
    """Build a minimal MARCXML record."""
    fields = "".join(
        f'<datafield tag="{tag}"><subfield code="a">{text}</subfield></datafield>'
        for tag, text in (("100", author), ("245", title))
        if text is not None
    )
    return (
        f"<record><leader>00000na{level} a2200000 a 4500</leader>"
        f'<controlfield tag="008">160101s{year}</controlfield>{fields}</record>'
    )


class LibraryBuilder:
    """Builds the source tables for a test. By default, rows are eligible and belong to HILL."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.rows = defaultdict(list)
        self._ids = count(1000)
        self._records = {}
        parent_by_unit = {
            ROOT: None,
            NORTH: ROOT,
            SOUTH: ROOT,
            HILL: NORTH,
            LAKE: NORTH,
            PORT: SOUTH,
        }
        for unit, parent in parent_by_unit.items():
            self.add("org_unit", id=unit, parent_ou=parent)
        self.main_shelf = self.shelf("Adult Fiction")

    def add(self, table, **row):
        """Add a row, and return its id if the table has one."""
        if "id" in SCHEMAS[table].names:
            row.setdefault("id", next(self._ids))
        self.rows[table].append(row)
        return row.get("id")

    def shelf(self, name, **overrides):
        return self.add(
            "copy_location", **{"name": name, "owning_lib": HILL, **OPEN, **overrides}
        )

    def title(self, record, marc_xml):
        self._records[record] = marc_xml

    def holding(self, record, owner=HILL):
        if record is not None:
            self._records.setdefault(record, marc())
        return self.add("call_number", record=record, owning_lib=owner)

    def copy(self, record=None, **overrides):
        """Add a copy, creating a call number for the record unless ``call_number`` is given."""
        defaults = {
            "circ_lib": HILL,
            "location": self.main_shelf,
            "circ_modifier": "Book",
            "create_date": JUNE,
            **OPEN,
        }
        row = defaults | overrides
        if "call_number" not in row:
            row["call_number"] = self.holding(record, row["circ_lib"])
        return self.add("item_copy", **row)

    def loan(self, copy_id, times=1, **overrides):
        for _ in range(times):
            row = {
                "target_copy": copy_id,
                "circ_lib": HILL,
                "xact_start": JUNE,
            } | overrides
            self.add("circulation", **row)

    def bucket(self, description, home=HILL, stored=()):
        owner_id = self.add("usr", home_ou=home)
        bucket_id = self.add("record_bucket", owner=owner_id, description=description)
        for record in stored:
            self.add("bucket_item", bucket=bucket_id, target_biblio_record_entry=record)
        return bucket_id

    def write(self):
        """Write all tables as Parquet to a new directory and return its path."""
        output_dir = self.folder / f"tables-{next(self._ids)}"
        output_dir.mkdir()
        records = [
            {"id": record, "marc": marc_xml}
            for record, marc_xml in self._records.items()
        ]
        for table, schema in SCHEMAS.items():
            rows = self.rows[table] + (records if table == "record_entry" else [])
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
            pq.write_table(arrow_table, output_dir / f"{table}.parquet")
        return str(output_dir)

    def catalog(self):
        return ParquetCatalog(self.spark, self.write())


def drop_column(data_dir, table, column):
    """Rewrite a table's Parquet file without the given column."""
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)


def add_edge_case_rows(library, seed):
    """Add random rows with nulls, dangling foreign keys, ties, cycles, 64-bit ids and key skew."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_fk(ids):
        """Pick a foreign key. About a third are the first id; a few are dangling or null."""
        return maybe_null(
            rng.choices([ids[0], rng.choice(ids), 999_999], [33, 64, 3])[0]
        )

    def random_timestamp(max_age_days):
        jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 1, 9_000_000_000]))
        return maybe_null(
            AS_OF - timedelta(days=rng.randint(-3, max_age_days)) + jitter
        )

    def random_flags():
        return {flag: rng.choices([True, False, None], [94, 3, 3])[0] for flag in OPEN}

    edge_case_units = {
        -1: NORTH,
        0: -1,
        2**40: HILL,
        31: 32,
        32: 31,
        33: 32,
        40: 40,
        50: 777,
        51: 50,
    }
    for unit, parent in edge_case_units.items():
        library.add("org_unit", id=unit, parent_ou=parent)
    units = [HILL, LAKE, PORT, NORTH, SOUTH, ROOT, *edge_case_units]

    shelf_names = [
        "YA DVD",
        "Youth",
        "LARGE print",
        "Magazines",
        "Periodicals",
        "Video\n",
        "JUV",
        "",
    ]
    shelves = [library.main_shelf] + [
        library.shelf(
            maybe_null(rng.choice(shelf_names)),
            owning_lib=random_fk(units),
            **random_flags(),
        )
        for _ in range(60)
    ]
    records = [7, 0, -1, 2**41, *range(100, 260)]
    for record in records:
        marc_xml = marc(
            rng.choice("mmmmmsb"),
            rng.choice([2014, 2015, 2016, 2016, "19uu"]),
            "Été 🙂",
        )
        library.title(
            record,
            maybe_null(rng.choices([marc_xml, marc_xml[:60], ""], [92, 5, 3])[0]),
        )
    holdings = [
        library.add(
            "call_number", record=random_fk(records), owning_lib=random_fk(units)
        )
        for _ in range(500)
    ]
    formats = ["Book", "Book", "DVD", "Bluray", "dvd", "Audiobook CD", "DVD ", ""]
    copies = [library.copy(7)] + [
        library.copy(
            id=copy_id,
            call_number=random_fk(holdings),
            circ_lib=random_fk(units),
            location=random_fk(shelves),
            circ_modifier=maybe_null(rng.choice(formats)),
            create_date=random_timestamp(200),
            **random_flags(),
        )
        for copy_id in [-1, 2**42, *range(5000, 6200)]
    ]
    users = [library.add("usr", home_ou=random_fk(units)) for _ in range(60)]
    for _ in range(2500):
        library.loan(
            random_fk(copies),
            times=rng.choice([1, 1, 1, 2]),
            circ_lib=random_fk(units),
            xact_start=random_timestamp(115),
            checkin_scan_time=random_timestamp(20),
            usr=random_fk(users),
            create_time=random_timestamp(25),
        )
    descriptions = [list_type.name for list_type in ALL_TYPES] + [
        "NEWITEMS",
        "mine",
        None,
    ]
    buckets = [
        library.add("record_bucket", owner=random_fk(users), description=description)
        for description in descriptions * 6
    ]
    for _ in range(900):
        library.add(
            "bucket_item",
            bucket=random_fk(buckets),
            target_biblio_record_entry=random_fk(records),
        )
    notice_texts = ["<notice><patron>A</patron></notice>", "<notice>B & C", "", "\n "]
    outputs = [
        library.add(
            "event_output", id=output_id, data=maybe_null(rng.choice(notice_texts))
        )
        for output_id in [3, -9000, 2**43, *range(4000, 20000, 500)]
    ]
    for _ in range(300):
        template_id = maybe_null(rng.randint(1, 3))
        library.add(
            "trigger_event",
            event_def=template_id,
            template_output=random_fk(outputs),
            run_time=random_timestamp(3),
        )
