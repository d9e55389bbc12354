"""JSON and cast expressions shared by every model.

All rules about reading game documents live here: documents are parsed once
into ``VARIANT``; values are read as JSON text and then cast, so that ``1.5``
or ``true`` fail an integer cast instead of being silently truncated. The
casts raise on bad input independently of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text substituted for a NULL field before hashing a surrogate key; it is the
# widely used convention, kept so keys agree with tables keyed the same way.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

# Spellings accepted for booleans (compared case-insensitively, spaces trimmed).
TRUE_SPELLINGS = ["true", "t", "yes", "on", "1"]
FALSE_SPELLINGS = ["false", "f", "no", "off", "0"]

# Follows a document's text where it must be the only value.
END_MARKER = "end of document"

# Labels of the game type codes.
GAME_TYPE_LABELS = {1: "Preseason", 2: "Regular Season", 3: "Playoffs"}
UNKNOWN_GAME_TYPE = "Unknown"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_checked(text: Column | str) -> Column:
    """Text that is known to be one JSON value to VARIANT (repeated keys: last wins)."""
    return F.try_parse_json(_c(text))


def parse_document(text: Column | str) -> Column:
    """Text that is one JSON value and nothing else to VARIANT, else NULL.

    Of repeated keys the last wins. Parsers stop at the end of the first value.
    So the text is read as the first element of an array that a marker closes:
    text after the value either breaks the array or adds elements to it.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(f',"{END_MARKER}"]')))
    alone = lambda a: (F.try_variant_get(a, "$[1]", "string") == END_MARKER) & F.try_variant_get(a, "$[2]", "variant").isNull()
    return F.transform(F.array(marked), lambda a: F.when(alone(a), F.variant_get(a, "$[0]", "variant")))[0]


def is_json_object(text: Column | str, doc: Column | str) -> Column:
    """True when ``text`` parsed (into ``doc``) and is a JSON object."""
    return _c(doc).isNotNull() & _c(text).rlike(r"^\s*\{")


def is_object_at(doc: Column | str, path: str) -> Column:
    """True when the value at ``path`` is a JSON object.

    Casting to a one-field struct only looks that field up, so the test does
    not copy the object's other values.
    """
    return F.try_variant_get(_c(doc), path, "struct<id:variant>").isNotNull()


def sub(doc: Column | str, path: str) -> Column:
    """The JSON value at ``path`` as VARIANT (JSON null stays JSON null)."""
    return F.variant_get(_c(doc), path, "variant")


def text(doc: Column | str, path: str) -> Column:
    """The value at ``path`` as text: strings unquoted, numbers as digits,
    objects and arrays as JSON; missing paths and JSON null give NULL."""
    return F.variant_get(_c(doc), path, "string")


def array(doc: Column | str, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when missing or
    JSON null; any other value fails the job."""
    return F.variant_get(_c(doc), path, "array<variant>")


def try_array(doc: Column | str, path: str = "$") -> Column:
    """Like :func:`array` but NULL for values that are not arrays."""
    return F.try_variant_get(_c(doc), path, "array<variant>")


def array_length(doc: Column | str, path: str = "$") -> Column:
    """Number of elements of the array at ``path``; 0 when it is missing,
    JSON null or not an array."""
    return F.coalesce(F.size(try_array(doc, path)), F.lit(0)).cast("int")


def select_parsed(df, *columns: Column, keep: Column | None = None):
    """Project columns that hold a freshly parsed document, once per row.

    Catalyst pushes a filter below the projection that defines the columns
    it tests, substituting their definitions, so a filter on any field read
    from a document would parse the document again for every condition (and
    before any repartition meant to spread the parsing). Emitting the parse
    result through a one-element ``inline`` keeps later filters above it;
    projections above it still prune unused fields. Keep ``columns`` to the
    parsed document and the plain columns beside it. ``keep`` drops rows
    where it is not true, inside the same step.
    """
    packed = F.array(F.struct(*columns))
    if keep is not None:
        packed = F.when(keep, packed)
    return df.select(F.inline(packed))


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("NULL"))))


def to_int(value: Column) -> Column:
    """Integer cast of text that fails on anything but (spaced) integer text."""
    cast = value.try_cast("int")
    return F.when(value.isNull(), F.lit(None).cast("int")).when(
        cast.isNotNull(), cast
    ).otherwise(_fail("invalid integer text: ", value).cast("int"))


def to_bool(value: Column) -> Column:
    """Boolean cast accepting true/false, t/f, yes/no, on/off and 1/0."""
    v = F.lower(F.trim(value))
    return (
        F.when(value.isNull(), F.lit(None).cast("boolean"))
        .when(v.isin(TRUE_SPELLINGS), F.lit(True))
        .when(v.isin(FALSE_SPELLINGS), F.lit(False))
        .otherwise(_fail("invalid boolean text: ", value).cast("boolean"))
    )


def to_timestamp_ntz(value: Column) -> Column:
    """Date-time text to TIMESTAMP_NTZ: any written offset is dropped, not
    applied. Unreadable text fails the job."""
    cast = value.try_cast("timestamp_ntz")
    return F.when(value.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        cast.isNotNull(), cast
    ).otherwise(_fail("invalid timestamp text: ", value).cast("timestamp_ntz"))


def int_at(doc: Column | str, path: str) -> Column:
    return to_int(text(doc, path))


def game_type_label(game_type_id: Column) -> Column:
    out = F.when(game_type_id == 3, GAME_TYPE_LABELS[3])
    out = out.when(game_type_id == 2, GAME_TYPE_LABELS[2])
    out = out.when(game_type_id == 1, GAME_TYPE_LABELS[1])
    return out.otherwise(UNKNOWN_GAME_TYPE)


def surrogate_key(*parts: Column) -> Column:
    """Lowercase hex MD5 of the parts' text joined with '-', NULLs replaced."""
    texts = [F.coalesce(p.cast("string"), F.lit(SURROGATE_KEY_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def with_keys(obj: Column, extra: dict[str, Column]) -> Column:
    """A JSON object plus (or with replaced) keys, as VARIANT.

    ``obj`` must be a VARIANT object; values of ``extra`` are VARIANT columns.
    Keys already present in ``obj`` are replaced, as a dict update would.
    """
    names = list(extra)
    as_map = F.variant_get(obj, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: ~k.isin(names))
    added = F.create_map(*[x for n in names for x in (F.lit(n), extra[n])])
    return F.map_concat(kept, added)


def text_as_variant(value: Column) -> Column:
    """A string column as a JSON string value."""
    return value.cast("string").cast("variant")
