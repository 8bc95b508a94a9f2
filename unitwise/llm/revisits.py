"""Web captures that only say "not modified", given the page they refer to.

A crawler that asks again for a page it has gets status 304 and no body. Each such capture is
joined with the latest earlier full response for the same canonical address. Its validators (entity
tag, or else the date of the last change) tell whether that is the page the server meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stored headers that a 304 response may bring up to date; those that describe the body stay.
UPDATED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
TRACKING = r"(?:utm_[a-z]+|fbclid|gclid)=[^&]*"
# Captures of one address are spread over so many periods of time.
PERIODS = 64


def canonical_url(url: Column) -> Column:
    """One spelling of an address: host in lower case, without scheme, fragment, default port, tracking and last slash."""
    plain = F.regexp_replace(F.regexp_replace(F.btrim(url), "#.*$", ""), "(?i)^https?://", "")
    host, rest = F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), F.regexp_extract(plain, r"^[^/?]*(.*)$", 1)
    rest = F.regexp_replace(F.regexp_replace(rest, rf"(?<=[?&]){TRACKING}(?:&|$)", ""), r"[?&]$", "")
    return F.concat(F.regexp_replace(host, r":(?:80|443)$", ""), F.regexp_replace(rest, r"/(?=\?|$)", ""))


def _validators(headers: Column) -> Column:
    low = F.transform_keys(F.coalesce(headers, F.create_map().cast("map<string,string>")), lambda k, _: F.lower(k))
    return F.struct(F.regexp_replace(low["etag"], "^W/", "").alias("tag"), low["last-modified"].alias("modified"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every capture with status 304 in ``captures``, with the response it stands for.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``, ``status``, ``headers`` (a map) and
    ``body``. Returns ``record_id``, ``url``, ``captured_at``, ``outcome``, ``response_id``, ``headers`` and
    ``body``. The outcome is ``resolved`` if the validators agree, ``unchecked`` if there are none in common,
    ``changed`` if they differ and ``missing`` without an earlier response; the last two have no body.

    Of captures at one time, the one with the smaller id is earlier. Rows without an address or a time are
    ``missing``. An address with very many captures is handled by period, so no task gets all of them.
    """
    bounds = captures.agg(F.min("captured_at").cast("double").alias("low"), F.max("captured_at").cast("double").alias("high"))
    seen = captures.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "status", _validators(F.col("headers")).alias("validators")
    ).where(F.col("status").isin(200, 304))
    period = ((F.col("captured_at").cast("double") - F.col("low")) * PERIODS / F.greatest(F.col("high") - F.col("low"), F.lit(1.0))).cast("int")
    seen = seen.crossJoin(F.broadcast(bounds)).withColumn("period", period).drop("low", "high")  # one row of bounds
    response = F.when(
        (F.col("status") == 200) & F.col("page").isNotNull() & F.col("captured_at").isNotNull(), F.struct("captured_at", "record_id", "validators")
    )
    last = seen.groupBy("page", "period").agg(F.max(response).alias("last"))
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select(F.col("page").alias("_page"), F.col("period").alias("_period"), F.last("last", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("page", "period").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        seen.withColumn("near", F.last(response, ignorenulls=True).over(within))
        .where("status = 304")
        .join(last, (F.col("page") == F.col("_page")) & (F.col("period") == F.col("_period")), "left")
        .withColumn("found", F.coalesce("near", "carried"))
    )
    old, new = F.col("found.validators"), F.col("validators")
    same = F.coalesce(old["tag"] == new["tag"], old["modified"] == new["modified"])
    outcome = F.when(F.col("found").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    found = found.select("record_id", outcome.alias("outcome"), F.when(outcome.isin("resolved", "unchecked"), F.col("found.record_id")).alias("response_id"))
    stored = captures.select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body")
    own = captures.where("status = 304").select("record_id", "url", "captured_at", "headers")
    none = F.create_map().cast("map<string,string>")
    fresh = F.map_filter(F.coalesce("headers", none), lambda k, _: F.lower(k).isin(*UPDATED_HEADERS))
    names = F.transform(F.map_keys(fresh), F.lower)
    kept = F.map_filter(F.coalesce("stored", none), lambda k, _: ~F.array_contains(names, F.lower(k)))
    joined = own.join(found, "record_id").join(stored, "response_id", "left")
    merged = F.when(F.col("response_id").isNull(), F.col("headers")).otherwise(F.map_concat(kept, fresh))
    return joined.select("record_id", "url", "captured_at", "outcome", "response_id", merged.alias("headers"), "body")
