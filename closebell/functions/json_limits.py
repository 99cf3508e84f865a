"""Truncate JSON to Spark's parser limits so that an oversized unused field doesn't fail a page.

Keys are truncated to ``MAX_KEY_LENGTH`` characters. Content deeper than ``MAX_NESTING_DEPTH`` is
dropped without being parsed, since parsing it could overflow a task's stack. The only limit that
still makes a body malformed is a number with more than 100,000 digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": "100000",
    "maxStringLen": str(2**31 - 1),
}
MAX_KEY_LENGTH = 25_000
MAX_NESTING_DEPTH = 400

JSON_STRING_CHAR = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
LONG_KEY_OR_STRING = rf'("{JSON_STRING_CHAR}{{{MAX_KEY_LENGTH}}}+){JSON_STRING_CHAR}*+("\s*:)|("{JSON_STRING_CHAR}*+"?)'
BRACKET_OR_TEXT_BETWEEN = r'(?s)[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.?)*+"?)++'

DEPTH_LIMITED_BODY_SQL = f"""aggregate(
    regexp_extract_all(body, r'{BRACKET_OR_TEXT_BETWEEN}', 0),
    named_struct('depth', 0, 'at', 1, 'resumed', 1, 'kept', ''),
    (seen, part) -> named_struct(
        'depth', seen.depth + int(part IN ('[', '{{')) - int(part IN (']', '}}')),
        'at', seen.at + length(part),
        'resumed', IF(seen.depth = {MAX_NESTING_DEPTH} AND part IN (']', '}}'), seen.at, seen.resumed),
        'kept', IF(seen.depth = {MAX_NESTING_DEPTH - 1} AND part IN ('[', '{{'),
            seen.kept || substr(body, seen.resumed, seen.at - seen.resumed + 1), seen.kept)),
    seen -> seen.kept || substr(body, seen.resumed))"""


def truncate_body_to_limits() -> Column:
    """Return the ``body`` column, rewritten only if it is large enough to exceed a limit."""
    open_bracket_count = (
        "octet_length(body) - octet_length(replace(replace(body, '['), '{'))"
    )
    depth_limited = F.expr(
        f"IF({open_bracket_count} > {MAX_NESTING_DEPTH}, {DEPTH_LIMITED_BODY_SQL}, body)"
    )
    keys_truncated = F.regexp_replace(depth_limited, LONG_KEY_OR_STRING, "$1$2$3")
    return F.when(
        F.octet_length("body") > 2 * MAX_KEY_LENGTH, keys_truncated
    ).otherwise(depth_limited)
