"""Column expressions for text, time, labels and links.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Permalink and dashboard link templates used in stored records and alerts.
STATUS_URL = "https://m.example.com/status/"
DETAIL_URL = "https://m.example.com/detail/"
TOPIC_PAGE_URL = "http://localhost:8080/topic.do?id="

# The repost marker that makes a training line worthless.
REPOST_MARKER = "转发微博"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(c) -> Column:
    """A costly column as a generated one: the optimizer would compute a plain one again in each filter that uses it."""
    return F.explode_outer(F.array(_col(c)))


def trim_unicode(c) -> Column:
    """Strip leading and trailing Unicode white space (tabs and U+3000 included)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def strip_markup(c) -> Column:
    """Delete HTML tags ``</?word...>``; inner text and entities such as ``&amp;`` stay.

    ``(?U)`` makes ``\\w`` match any Unicode word character, so tags named in
    Chinese are removed too, while ``1<2 and 3>2`` is left alone.
    """
    return F.regexp_replace(_col(c), r"(?U)</?\w+[^>]*>", "")


def clean_cjk(c) -> Column:
    """Training-text cleaning for Chinese microblog text, in this order:

    apostrophes deleted; everything from the first ``http`` to the end deleted;
    ``#`` deleted; U+FFFD deleted; ASCII white space (space, tab, LF, VT, FF,
    CR) deleted; ASCII letters and digits deleted; each punctuation character
    (general category P, which includes 【 and ，) replaced by one space.
    """
    x = F.regexp_replace(_col(c), "'", "")
    x = F.regexp_replace(x, r"(?s)http.*", "")
    x = F.regexp_replace(x, r"[#\uFFFD \t\n\x0B\f\ra-zA-Z0-9]+", "")
    return F.regexp_replace(x, r"\p{P}", " ")


def meaningful_length(c) -> Column:
    """Length in code points after removing leading/trailing chars at or below U+0020."""
    return F.char_length(F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+$", ""))


# Site comment times look like 'Sat Jul 20 07:15:09 +0800 2019'.
_SITE_TIME = (
    r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{2} \d{2}:\d{2}:\d{2}) "
    r"[+-]\d{4} (\d{4})$"
)


def normalize_site_time(c) -> Column:
    """Parse the site's comment time as source wall-clock time; the UTC offset is ignored.

    Anything not of the exact form gives null (``try_to_timestamp``).
    """
    raw = _col(c)
    ok = F.coalesce(raw.rlike(_SITE_TIME), F.lit(False))
    stamp = F.concat_ws(" ", F.regexp_extract(raw, _SITE_TIME, 1), F.regexp_extract(raw, _SITE_TIME, 2))
    parsed = F.try_to_timestamp(stamp, F.lit("MMM dd HH:mm:ss yyyy"))
    return F.when(ok, parsed).cast("timestamp")


def parse_wire_time(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (UTC); any other shape gives null."""
    raw = _col(c)
    ok = F.coalesce(raw.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.lit(False))
    return F.when(ok, F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss"))).cast("timestamp")


def digits_to_long(c) -> Column:
    """A JSON number or a string of ASCII digits as a long; anything else null."""
    raw = _col(c)
    return F.when(F.coalesce(raw.rlike(r"^[0-9]+$"), F.lit(False)), raw.try_cast("long"))


def json_long(value) -> Column:
    """A variant from JSON as a long: a whole number, or a string of ASCII digits; anything else null."""
    value = _col(value)
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "decimal(38, 6)")
    whole = F.when(number == F.floor(number), number.try_cast("long"))
    return F.when(kind == "STRING", digits_to_long(F.try_variant_get(value, "$", "string"))).when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), whole)


def json_text(value) -> Column:
    """A variant from JSON as text: a string or a number; objects, arrays and booleans give null."""
    value = _col(value)
    return F.when(F.schema_of_variant(value).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "string"))


def gender_label(code) -> Column:
    """'m' is male, 'f' female; anything else, null included, is other."""
    code = _col(code)
    return F.when(code == "m", "male").when(code == "f", "female").otherwise("other")


def status_url(article_id) -> Column:
    return F.concat(F.lit(STATUS_URL), _col(article_id))


def detail_url(article_id) -> Column:
    return F.concat(F.lit(DETAIL_URL), _col(article_id))


def hour_of(ts) -> Column:
    """Truncate an event time to its hour (UTC session: source wall-clock hour)."""
    return F.date_trunc("hour", _col(ts))


def hour_label(ts) -> Column:
    """Hour as shown on charts: ``yyyy-MM-dd HH``."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH")
