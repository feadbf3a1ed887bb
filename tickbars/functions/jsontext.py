"""JSON helpers over text columns.

JSON is parsed once into Spark's VARIANT type (``try_parse_json``); members are
then read from the variant, which is far cheaper than re-parsing the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON whitespace followed by '{': a valid JSON text that starts this way is an object.
_OBJECT_START = r"^[ \t\r\n]*\{"


def parse_pair(text: Column) -> Column:
    """VARIANT of an array of the JSON text and the text's own hash; ``first_of_pair`` takes the text's value out.

    The parser stops after the first value and ignores what follows. So a text is one
    JSON value exactly if the array's second element is the hash, which no text holds
    of itself, and no third follows. Put the two steps in projections of their own: the
    second reads the first one's result several times.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def first_of_pair(text: Column, pair: Column) -> Column:
    """VARIANT of a JSON text from its ``parse_pair``, or null when the text is not JSON (empty included)."""
    whole = (F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text)) & F.variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(pair, "$[0]", "variant"))


def is_object(text: Column, variant: Column) -> Column:
    """True when ``text`` is valid JSON whose top level is an object."""
    return F.coalesce(variant.isNotNull() & text.rlike(_OBJECT_START), F.lit(False))


def member(variant: Column, name: str) -> Column:
    """Member ``name`` as a VARIANT; SQL null when absent, a variant null for JSON null."""
    return F.variant_get(variant, f"$.{name}", "variant")


def is_string(value: Column) -> Column:
    """True when a VARIANT holds a JSON string."""
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def string_member(variant: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string, else null."""
    value = member(variant, name)
    return F.when(is_string(value), F.variant_get(value, "$", "string"))


def raw_number(text: Column, name: str) -> Column:
    """The number written after ``"name":`` in the raw text, or empty text.

    Also empty where the name stands more than once: another object inside the
    message may have a member of that name.
    """
    named = rf'"{name}"[ \t\r\n]*:'
    number = F.regexp_extract(text, rf'{named}[ \t\r\n]*(-?[0-9][0-9.eE+\-]*)', 1)
    return F.when(F.regexp_count(text, F.lit(named)) == 1, number).otherwise(F.lit(""))


def written_form(raw: Column, parsed_text: Column) -> Column:
    """The member's text as written: the raw number when it denotes the same
    value as the parsed member (the variant renders ``1.77e+12`` as
    ``1.77E12``), else the parsed member's text."""
    same = (raw != F.lit("")) & (raw.try_cast("double") == parsed_text.try_cast("double"))
    return F.when(F.coalesce(same, F.lit(False)), raw).otherwise(parsed_text)
