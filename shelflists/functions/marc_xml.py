"""Extract MARCXML display fields, which require an XML parser.

Uses an Arrow UDF because Spark's XPath functions fail the whole job on one malformed record.
"""

from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# MARC 21 tags of the display fields; the text is in subfield a.
_DISPLAY_TAGS = {"title": "245", "author": "100"}


def extract_title_and_author(marc_col: str = "marc") -> Column:
    """Extract a struct of ``title`` and ``author``; null where empty, missing or malformed."""
    xpaths = {
        name: f".//datafield[@tag='{tag}']/subfield[@code='a']"
        for name, tag in _DISPLAY_TAGS.items()
    }

    # Nested functions are pickled by value, so executors don't need this package installed.
    def parse_record(text: str | None) -> dict[str, str | None] | None:
        # Strip namespace prefixes instead of resolving them, so undeclared prefixes still parse.
        builder = ElementTree.TreeBuilder()
        parser = expat.ParserCreate()
        parser.StartElementHandler = lambda tag, attrs: builder.start(
            tag.split(":")[-1], attrs
        )
        parser.EndElementHandler = lambda tag: builder.end(tag.split(":")[-1])
        parser.CharacterDataHandler = builder.data
        try:
            parser.Parse(text or "", True)
        except expat.ExpatError:
            return None
        record = builder.close()
        subfields = {name: record.find(xpath) for name, xpath in xpaths.items()}
        return {
            name: "".join(subfield.itertext()) or None
            for name, subfield in subfields.items()
            if subfield is not None
        }

    @F.arrow_udf("title string, author string")
    def parse_batch(records: pa.Array) -> pa.Array:
        result_type = pa.struct([(name, pa.string()) for name in xpaths])
        return pa.array(map(parse_record, records.to_pylist()), result_type)

    return parse_batch(marc_col)
