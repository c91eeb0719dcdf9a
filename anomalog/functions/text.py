"""Column expressions that turn raw log fields into model text.

Everything here is a built-in Spark expression (regular expressions, string
functions, casts), so it runs inside whole-stage code generation on the
executors with no Python worker in the path.

Masking follows Python's Unicode-aware ``re`` semantics: ``\\b`` is written as
look-arounds on ``[\\p{L}\\p{N}_]`` (Python's word characters) and ``\\d`` as
``\\p{Nd}`` (Python's decimal digits), because Java's own ``\\b`` disagrees
with Python next to combining marks and non-Latin letters.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A Python "word" character: letters, numerics and the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
NOT_AFTER_WORD = r"(?<!" + WORD_CHAR + r")"
NOT_BEFORE_WORD = r"(?!" + WORD_CHAR + r")"

# IPv4-looking runs: four groups of one to three digits, no octet range check.
IPV4_PATTERN = NOT_AFTER_WORD + r"(?:\p{Nd}{1,3}\.){3}\p{Nd}{1,3}" + NOT_BEFORE_WORD
# User tokens such as User7; case-sensitive, digits only after the prefix.
USER_PATTERN = NOT_AFTER_WORD + r"User\p{Nd}+" + NOT_BEFORE_WORD
IP_TOKEN = "[IP]"
USER_TOKEN = "[USER]"
# Text a missing message becomes before it is masked.
NULL_MESSAGE_TEXT = "None"

# The characters Python's str.isspace() accepts, which float() strips.
PY_SPACE_CHARS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)
PY_SPACE = "[" + PY_SPACE_CHARS + "]"
_DIGITPART = r"\p{Nd}(?:_?\p{Nd})*"
_NUMBER = r"(?:(?:" + _DIGITPART + r")?\." + _DIGITPART + r"|" + _DIGITPART + r"\.?)"
_EXPONENT = r"(?:[eE][+-]?" + _DIGITPART + r")"
# Python's float() literal grammar: sign, decimal or exponent form, underscores
# between digits, inf/infinity/nan in any case, surrounding white space.
PY_FLOAT_PATTERN = (
    "^" + PY_SPACE + "*[+-]?(?:" + _NUMBER + _EXPONENT + "?|(?i:infinity|inf|nan))"
    + PY_SPACE + "*$"
)


def _non_ascii_decimal_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit and its ASCII value, built from Unicode data."""
    src, dst = [], []
    for code in range(128, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _non_ascii_decimal_digits()


def mask_ip(c: Column) -> Column:
    """Replace every IPv4-looking run with ``[IP]``."""
    return F.regexp_replace(c, IPV4_PATTERN, IP_TOKEN)


def mask_user(c: Column) -> Column:
    """Replace every ``User<digits>`` token with ``[USER]``."""
    return F.regexp_replace(c, USER_PATTERN, USER_TOKEN)


def normalize_message(c: Column, null_text: str | None = NULL_MESSAGE_TEXT) -> Column:
    """Mask addresses, then user tokens. A null message becomes ``null_text``.

    Pass ``null_text=None`` to keep missing messages null.
    """
    src = c if null_text is None else F.coalesce(c, F.lit(null_text))
    return mask_user(mask_ip(src))


def parse_duration(c: Column) -> Column:
    """Milliseconds from duration text such as ``28ms``, as single precision.

    One trailing ``ms`` (case-sensitive) is dropped and the rest is read as a
    Python float literal; null or unreadable text gives 0.0, ``nan`` gives NaN.
    The literal is validated before the cast because Spark's own cast accepts
    forms Python rejects (``28d``, hexadecimal floats). Plain whole numbers of
    milliseconds, nearly all durations, skip these rules.
    """
    plain = c.rlike(r"^[0-9]{1,9}ms\z")
    stripped = F.when(c.endswith("ms"), c.substr(F.lit(1), F.length(c) - F.lit(2))).otherwise(c)
    valid = stripped.rlike(PY_FLOAT_PATTERN)
    core = F.regexp_replace(stripped, "^" + PY_SPACE + "+|" + PY_SPACE + "+$", "")
    core = F.translate(F.regexp_replace(core, "_", ""), _DIGITS_FROM, _DIGITS_TO)
    unsigned = F.lower(F.regexp_replace(core, "^[+-]", ""))
    negative = core.startswith("-")
    value = (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(
            unsigned.isin("inf", "infinity"),
            F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .otherwise(core.try_cast("double"))
    )
    general = F.when(valid, F.coalesce(value, F.lit(0.0))).otherwise(F.lit(0.0)).cast("float")
    return F.when(plain, stripped.try_cast("double").cast("float")).otherwise(general)


def with_python_float_text(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the double ``src`` written the way Python's ``repr`` does.

    Shortest round-trip digits, ``.0`` on whole numbers, and exponent form only
    below 1e-4 or from 1e16 (``1e-05``, ``1e+16``). Spark's string cast gives
    the digits in Java's layout (``1.0E7``), so the digits are re-laid out.
    Java's digits are the shortest for every value widened from single
    precision below 1e16, which is what durations are; for other doubles they
    can carry one digit more than Python's. The work is staged over a few projections so that each
    stays small enough for whole-stage code generation.
    """
    tmp = [f"__{out}_{i}" for i in range(6)]
    j, mant, e10, digits, point, n = tmp
    staged = df.withColumn(j, F.col(src).cast("string"))
    staged = staged.withColumns(
        {
            mant: F.regexp_extract(F.col(j), r"^-?([0-9.]+)", 1),
            e10: F.coalesce(F.regexp_extract(F.col(j), r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0)),
        }
    )
    all_digits = F.regexp_replace(F.col(mant), "[.]", "")
    int_len = F.length(F.substring_index(F.col(mant), ".", 1))
    lead = F.length(all_digits) - F.length(F.expr(f"ltrim('0', regexp_replace({mant}, '[.]', ''))"))
    staged = staged.withColumns(
        {
            digits: F.expr(f"trim(BOTH '0' FROM regexp_replace({mant}, '[.]', ''))"),
            point: int_len + F.col(e10) - lead,
        }
    )
    staged = staged.withColumn(n, F.length(F.col(digits)))
    # Java 17 sometimes writes one digit more than the shortest round trip
    # (2**-24 as 5.9604644775390625E-8); keep one digit less when that
    # still reads back as the same double.
    short = f"__{out}_short"
    rounded = F.expr(f"round(CAST(concat('0.', {digits}) AS DECIMAL(38,37)), 16)")
    staged = staged.withColumn(short, F.regexp_replace(F.regexp_replace(rounded.cast("string"), "^0[.]", ""), "0+$", ""))
    reads_back = F.concat(F.lit("0."), F.col(short), F.lit("E"), F.col(point).cast("string")).cast("double") == F.abs(F.col(src))
    use_short = (F.col(n) == 17) & ~rounded.cast("string").startswith("1") & reads_back
    staged = staged.withColumns({
        digits: F.when(use_short, F.col(short)).otherwise(F.col(digits)),
    }).withColumn(n, F.length(F.col(digits))).drop(short)
    d, p, k = F.col(digits), F.col(point), F.col(n)
    fixed = (
        F.when(p <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -p), d))
        .when(p >= k, F.concat(d, F.repeat(F.lit("0"), p - k), F.lit(".0")))
        .otherwise(F.concat(d.substr(F.lit(1), p), F.lit("."), d.substr(p + 1, k)))
    )
    e = p - 1
    sci = F.concat(
        d.substr(1, 1),
        F.when(k > 1, F.concat(F.lit("."), d.substr(F.lit(2), k))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(e) < 10, F.concat(F.lit("0"), F.abs(e).cast("string"))).otherwise(F.abs(e).cast("string")),
    )
    laid_out = F.when(k == 0, F.lit("0.0")).when((p > -4) & (p <= 16), fixed).otherwise(sci)
    v = F.col(src)
    text = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == float("inf"), F.lit("inf"))
        .when(v == float("-inf"), F.lit("-inf"))
        .otherwise(F.concat(F.when(F.col(j).startswith("-"), F.lit("-")).otherwise(F.lit("")), laid_out))
    )
    return staged.withColumn(out, text).drop(*tmp)


def compose_text(level: Column, service: Column, message: Column, time_text: Column | None = None) -> Column:
    """The single text the encoder embeds for one log row.

    ``LOGLEVEL=<level> SERVICE=<service> TIME=<t> TEXT=<message>``; ``t`` is
    the duration as text (see ``with_python_float_text``). Without it the
    ``TIME=`` field is left out. Values are used as they are: no trimming or
    case folding.
    """
    parts = [F.lit("LOGLEVEL="), level, F.lit(" SERVICE="), service]
    if time_text is not None:
        parts += [F.lit(" TIME="), time_text]
    parts += [F.lit(" TEXT="), message]
    return F.concat(*parts)
