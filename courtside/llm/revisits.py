"""Resolving not-modified revisits in web archives to full responses.

A crawler that asks again for a page and is told "not modified" archives a revisit record
without a body. Its full response is the latest earlier one of the same canonical URL,
provided that the validators of both agree. The response's headers are then updated with
those that a not-modified answer may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer renews; all others stay as first received.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling per address: no scheme, ``www.``, default port, fragment or final slash; sorted query.

    Host names compare in lower case, paths as written. Text that is no web address stays.
    """
    whole = F.trim(url)
    parts = r"^(?i:https?)://([^/?#]*)([^?#]*)\??([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(whole, parts, 1)), r"^www\.|:80$|:443$", "")
    path = F.regexp_replace(F.regexp_extract(whole, parts, 2), "/+$", "")
    query = F.regexp_extract(whole, parts, 3)
    ordered = F.when(query == "", "").otherwise(F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&")))
    return F.when(whole.rlike(parts), F.concat(host, path, ordered)).otherwise(whole)


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever the case of its name, else null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, renewed: Column) -> Column:
    """``stored`` with the permitted headers of ``renewed`` in place of their old values."""
    new = F.filter(F.coalesce(renewed, F.array()), lambda h: F.lower(h["name"]).isin(*RENEWED_HEADERS))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), new)


def _agree(one: Column, other: Column) -> Column:
    """Weak comparison: a validator that one side lacks can't disagree."""
    plain = [F.regexp_replace(x, "^W/", "") for x in (one, other)]
    return F.coalesce(plain[0] == plain[1], F.lit(True))


def resolve_revisits(records: DataFrame, period: str = "day") -> DataFrame:
    """The full response that every revisit in ``records`` stands for.

    ``records`` has record_id long, url, captured_at timestamp, kind ('response' or
    'revisit'), headers array<struct<name, value>> and body. Returns per revisit record_id,
    url, captured_at, refers_to (record_id of the latest response of its canonical URL
    captured strictly earlier; among equal times the greatest id), outcome, headers and body.
    The outcome is ``resolved``, ``no earlier response`` or ``validators differ``; in the
    last two cases headers are the revisit's own and the body is null. Revisits without a
    URL or a time have no earlier response. Repeated records count once; of different ones with
    the same record_id, any one counts.

    The search works on ids alone. It is split by URL and ``period``, and each part starts
    from the latest response of the periods before, so a URL with very many captures is
    spread over tasks. Bodies move once, to the revisits that refer to them.
    """
    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id"))
    known = records.select(
        "record_id",
        "kind",
        canonical_url(F.col("url")).alias("page"),
        "captured_at",
        F.date_trunc(period, "captured_at").alias("period"),
    ).filter("page IS NOT NULL AND captured_at IS NOT NULL")
    by_period = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        known.groupBy("page", "period")
        .agg(F.max(response).alias("latest"))
        .select("page", "period", F.max("latest").over(by_period).alias("carried"))
    )
    earlier = (
        Window.partitionBy("page", "period").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    )
    references = (
        known.withColumn("own", F.max(response).over(earlier))
        .filter("kind = 'revisit'")
        .join(carried, ["page", "period"])
        .select("record_id", F.coalesce("own", "carried")["record_id"].alias("refers_to"))
        .filter("refers_to IS NOT NULL")
    )
    # Repeats go where the joins bring equal ids together anyway, so bodies aren't moved again for it.
    revisits = records.filter("kind = 'revisit'").select("record_id", "url", "captured_at", "headers")
    revisits = revisits.repartition("record_id").dropDuplicates(["record_id", "url", "captured_at"])
    responses = records.filter("kind = 'response' AND record_id IS NOT NULL").select(
        F.col("record_id").alias("source"), F.col("headers").alias("stored"), "body"
    )
    responses = responses.dropDuplicates(["source"])
    # Revisits without a response are spread over keys of their own; whatever they meet there is ignored.
    spread = -F.pmod(F.xxhash64("record_id"), F.lit(1 << 20)) - 1
    joined = (
        revisits.join(references.dropDuplicates(["record_id"]), "record_id", "left")
        .withColumn("source", F.coalesce("refers_to", spread))
        .join(responses, "source", "left")
    )
    valid = F.col("refers_to").isNotNull()
    for validator in ("etag", "last-modified"):
        valid &= _agree(header(F.col("headers"), validator), header(F.col("stored"), validator))
    return joined.select(
        "record_id",
        "url",
        "captured_at",
        "refers_to",
        F.when(F.col("refers_to").isNull(), "no earlier response").when(valid, "resolved").otherwise("validators differ").alias("outcome"),
        F.when(valid, merged_headers(F.coalesce("stored", F.array()), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(valid, F.col("body")).alias("body"),
    )
