"""Column expressions that read the fixed page layouts of the PV output site.

Pages are parsed with Java regular expressions evaluated inside the JVM, so
extraction stays in whole-stage code generation (or interpreted higher-order
functions) and never ships HTML to Python. The layouts are fixed and simple;
the patterns below do not try to be a general HTML parser.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# One <table id="tb"> element, the output table of generation pages.
# Text up to the next tag is taken in one possessive run, here and in the patterns
# below: it is read once, and the stack stays flat however many tags there are.
TB_TABLE = r"""(?is)<table\b[^>]*\sid\s*=\s*["']?tb(?=["'\s>])[^>]*>([^<]*+(?:<(?!/table\s*>)[^<]*+)*+)"""
# The first <table> element of a page (the specification form).
FIRST_TABLE = r"(?is)<table\b[^>]*>([^<]*+(?:<(?!/table\s*>)[^<]*+)*+)"
# Whole <tr> elements, including the opening tag, up to the next row or end.
ROW = r"(?is)<tr\b[^>]*+>[^<]*+(?:<(?!/tr\s*>|tr\b|/table\s*>)[^<]*+)*+"
# Whole <td> elements, including the opening tag, up to the next cell or end.
CELL = r"(?is)<td\b[^>]*+>[^<]*+(?:<(?!/td\s*>|td\b|/tr\s*>)[^<]*+)*+"
# First text node of every <td> of a row: after the opening tag, skip tags other
# than cell and row tags, then capture text up to the next tag ('' when none),
# without the white space around it.
CELL_FIRST_TEXT = r"(?is)<td\b[^>]*+>(?:<(?!/?t[dr]\b)[^>]*+>)*+(?U:\s*+((?:[^<\s]++|\s++(?!<|\z))*+))"
# Whole <a> elements.
ANCHOR = r"(?is)<a\b[^>]*+>[^<]*+(?:<(?!/a\s*>)[^<]*+)*+</a\s*>"
# Whole <script> elements.
SCRIPT = r"(?is)<script\b[^>]*>.*?</script\s*>"
# The value attribute of every <input> tag, in any quoting style.
INPUT_VALUE = r"""(?is)<input\b[^>]*?\svalue\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
# A tag's class attribute.
CLASS_ATTR = r"""(?is)^<[a-z0-9]+\b[^>]*?\sclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
# A tag's href attribute.
HREF_ATTR = r"""(?is)^<a\b[^>]*?\shref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
# First text node: skip leading tags, then the first run of characters that is not a tag.
FIRST_TEXT = r"^(?s)(?:<[^>]*+>)*+([^<]+)"
# Leading and trailing Unicode white space (tabs and no-break spaces included).
EDGE_SPACE = r"(?U)^\s+|\s+$"
# Character references: decimal, hexadecimal or named.
ENTITY = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"
# All named references of the HTML standard, as one text of names and characters.
_NAMED = "\x01".join(f"&{name}\x02{char}" for name, char in html5.items() if name.endswith(";"))


def _numeric_entity_char(ent: Column) -> Column:
    """Character for one '&#...;' reference, or the reference itself when invalid."""
    body = F.regexp_extract(ent, r"^&#([xX]?)([0-9a-fA-F]+);$", 2)
    is_hex = F.regexp_extract(ent, r"^&#([xX]?)", 1) != F.lit("")
    code = F.when(is_hex, F.conv(body, 16, 10)).otherwise(body).try_cast("bigint")
    valid = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(valid, char).otherwise(ent)


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` (a lambda binding).

    Spark does not share repeated sub-expressions inside conditional branches, so
    a derived value used several times in an expression is bound to a variable.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _entity_char(ent: Column) -> Column:
    """The character of one reference, or the reference itself when it names none."""
    named = F.try_element_at(F.str_to_map(F.lit(_NAMED), F.lit("\x01"), F.lit("\x02")), ent)
    return F.when(ent == F.lit("&amp;"), F.lit("&")).when(
        F.startswith(ent, F.lit("&#")), _numeric_entity_char(ent)).otherwise(F.coalesce(named, ent))


def decode_entities(c: Column) -> Column:
    """Decode HTML character references, each once: '&amp;lt;' becomes '&lt;'."""
    return let(c, _decode)


def _decode(c: Column) -> Column:
    between = F.split(c, ENTITY, -1)
    chars = F.transform(F.concat(extract_all(c, ENTITY), F.array(F.lit(""))), _entity_char)
    decoded = F.array_join(F.zip_with(between, chars, lambda text, char: F.concat(text, char)), "")
    only_amp = ~F.replace(c, F.lit("&amp;"), F.lit("")).contains("&")  # as in most links
    return F.when(only_amp, F.replace(c, F.lit("&amp;"), F.lit("&"))).otherwise(decoded)


def trim_unicode(c: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def clean_text(c: Column) -> Column:
    """Decode entities, trim, and turn '' into NULL."""
    return let(c, lambda x: F.nullif(trim_unicode(_decode(x)), F.lit("")))


def first_text(fragment: Column) -> Column:
    """Raw first text node of an element's inner HTML (NULL when there is none)."""
    return F.nullif(F.regexp_extract(fragment, FIRST_TEXT, 1), F.lit(""))


def inner_html(element: Column) -> Column:
    """Content of an element string after its opening tag."""
    return F.regexp_replace(element, r"^(?s)<[^>]*>", "")


def extract_all(html: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(html, F.lit(pattern), group)


def rows_of(fragment: Column) -> Column:
    """Array of whole <tr> elements."""
    return extract_all(fragment, ROW)


def cells_of(row: Column) -> Column:
    """Array of whole <td> elements of one row."""
    return extract_all(row, CELL)


def cell_text(cells: Column, i: int) -> Column:
    """Cleaned first text node of the i-th (1-based) cell, NULL when missing or empty."""
    return clean_text(first_text(inner_html(F.get(cells, i - 1))))


def cell_texts(row: Column) -> Column:
    """Cleaned first text node of every cell of a row, in one array (NULL for empty cells).

    Pick cells with `F.get(texts, i)`; a missing cell gives NULL.
    """
    return F.transform(
        extract_all(row, CELL_FIRST_TEXT, 1),
        lambda text: F.when(text.contains("&"), clean_text(text)).when(text != F.lit(""), text))


def attr_value(tag: Column, pattern: str) -> Column:
    """Attribute value matched by a pattern whose group holds it with its quotes; NULL when absent."""
    def unquoted(v: Column) -> Column:
        quoted = F.startswith(v, F.lit('"')) & F.endswith(v, F.lit('"')) | F.startswith(v, F.lit("'")) & F.endswith(v, F.lit("'"))
        return F.when(quoted & (F.length(v) > 1), v.substr(F.lit(2), F.length(v) - 2)).otherwise(F.nullif(v, F.lit("")))
    return let(F.regexp_extract(tag, pattern, 1), unquoted)


def has_class_word(tag: Column, words: list[str]) -> Column:
    """True when the tag's class attribute contains one of the words."""
    cls = F.coalesce(attr_value(tag, CLASS_ATTR), F.lit(""))
    alternatives = "|".join(words)
    return cls.rlike(rf"(?U)(^|\s)({alternatives})(\s|$)")


def ranking_rows(html: Column) -> Column:
    """Array of <tr> elements whose class contains the word e2 or o2."""
    return F.filter(rows_of(html), lambda r: has_class_word(r, ["e2", "o2"]))


def tb_rows(html: Column) -> Column:
    """Rows of the table with id 'tb'; empty when the page has no such table."""
    return rows_of(F.regexp_extract(html, TB_TABLE, 1))


def output_cells(html: Column) -> Column:
    """Cell texts of every row of the output table but its two heading rows, as an array of arrays."""
    return F.transform(F.slice(tb_rows(html), 3, 1 << 30), cell_texts)


def strip_tags(fragment: Column) -> Column:
    return F.regexp_replace(fragment, r"(?s)<[^>]*>", "")


def first_anchor_with_text(html: Column, needle: str) -> Column:
    """First <a> element whose text contains `needle` (case-sensitive), else NULL.

    Tags are taken out only of elements that have the first letter of `needle`.
    """
    anchors = F.filter(
        extract_all(html, ANCHOR),
        lambda a: F.contains(a, F.lit(needle[0])) & F.contains(strip_tags(inner_html(a)), F.lit(needle)),
    )
    return F.get(anchors, 0)


def href_of(anchor: Column) -> Column:
    """Decoded href of an <a> element (NULL when absent)."""
    return decode_entities(attr_value(anchor, HREF_ATTR))


def input_values(fragment: Column) -> Column:
    """Decoded value attributes of <input> tags in document order, quotes removed."""
    return F.transform(
        extract_all(fragment, INPUT_VALUE, 1),
        lambda v: decode_entities(
            F.when(v.rlike(r"""^(?s)(".*"|'.*')$"""), v.substr(F.lit(2), F.length(v) - 2))
            .otherwise(v)
        ),
    )
