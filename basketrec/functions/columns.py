"""Column expressions shared by the jobs. All are built-in, codegen-friendly Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the five rating buckets for a reorder probability p:
# p <= 0.2 rates 1, <= 0.4 rates 2, <= 0.6 rates 3, <= 0.8 rates 4, < 1.0 rates 5.
RATING_BOUNDS = [(0.2, 1.0), (0.4, 2.0), (0.6, 3.0), (0.8, 4.0)]
TOP_BUCKET_LIMIT = 1.0

RATING_MIN, RATING_MAX = 1.0, 5.0


def reorder_probability(first: Column | str, second: Column | str) -> Column:
    """Share of a product's buyers who bought it a second time: second / first, NULL on 0 or NULL."""
    return F.try_divide(F.col(second) if isinstance(second, str) else second,
                        F.col(first) if isinstance(first, str) else first).cast("double")


def rating_bucket(p: Column | str, closed_top: bool = False) -> Column:
    """1-5 rating of a reorder probability.

    By default the last bucket is open at 1.0: a probability of exactly 1 or
    more is kept unchanged (so p = 1 rates 1.0). With ``closed_top`` every
    p > 0.8 rates 5. NULL stays NULL.
    """
    p = F.col(p) if isinstance(p, str) else p
    expr = None
    for bound, value in RATING_BOUNDS:
        expr = (F.when(p <= bound, F.lit(value)) if expr is None else expr.when(p <= bound, F.lit(value)))
    if closed_top:
        return expr.when(p.isNotNull(), F.lit(5.0)).otherwise(F.lit(None).cast("double"))
    return expr.when(p < TOP_BUCKET_LIMIT, F.lit(5.0)).otherwise(p.cast("double"))


def clip_rating(score: Column) -> Column:
    """Clip a score to [1, 5]. Callers pass a non-NULL score (missing terms already counted as 0)."""
    return F.least(F.greatest(score, F.lit(RATING_MIN)), F.lit(RATING_MAX))


def fold_of(user_id: Column | str, product_id: Column | str, folds: int = 5) -> Column:
    """Deterministic fold: first 8 hex digits of md5('<user_id>:<product_id>') as unsigned int, mod folds."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    p = F.col(product_id) if isinstance(product_id, str) else product_id
    digest = F.md5(F.concat_ws(":", u.cast("string"), p.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(folds)).cast("int")


# Feature-folder names carry the run start as yyyy-MM-dd-HH:mm:ss; the published
# recommendation file is recommendations-yyyy-MM-dd-HH-mm-ss.json.
FEATURE_FOLDER_FORMAT = "yyyy-MM-dd-HH:mm:ss"
RESULT_NAME_FORMAT = "yyyy-MM-dd-HH-mm-ss"
RESULT_PREFIX, RESULT_SUFFIX = "recommendations-", ".json"


def utc_text(ts: Column, fmt: str) -> Column:
    """``ts`` formatted as UTC wall-clock time, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def parse_utc(text: Column, fmt: str) -> Column:
    """Text in ``fmt`` read as a UTC time; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))


def feature_folder_name(ts: Column) -> Column:
    """Folder name a feature run started at ``ts`` gets (UTC, fractions of a second dropped)."""
    return utc_text(ts, FEATURE_FOLDER_FORMAT)


def result_file_name(ts: Column) -> Column:
    """File name a modelling run at ``ts`` publishes its lists under."""
    return F.concat(F.lit(RESULT_PREFIX), utc_text(ts, RESULT_NAME_FORMAT), F.lit(RESULT_SUFFIX))


def key_folder(key: Column) -> Column:
    """Text of an object key before its first '/', the whole key when it has none."""
    return F.substring_index(key, "/", 1)


def key_file_name(key: Column) -> Column:
    """Text between the first and second '/' of a key (to the end without a second); NULL without '/'."""
    rest = F.substring(key, F.instr(key, "/") + 1, 1 << 30)
    return F.when(F.instr(key, "/") > 0, F.substring_index(rest, "/", 1))


def normalized_name(name: Column) -> Column:
    """Name for matching: Unicode NFC, outer white space removed, inner runs one blank, lower case."""
    from basketrec.functions.text import nfc

    return F.lower(F.trim(F.regexp_replace(nfc(name), r"(?U)\s+", " ")))
