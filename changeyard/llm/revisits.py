"""Not-modified revisits of a web archive, resolved to the response they repeat.

A crawler that is told "not modified" stores a revisit record without content.
An as-of join by canonical URL finds the latest earlier full response.  The
revisit resolves to it if their validators agree; the stored headers are then
updated with those that a not-modified answer may carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeyard.llm.common import materialize, pick

# Headers of a 304 answer that replace the stored ones.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling for equivalent URLs.

    Scheme and host are lower-cased; the fragment, a default port and an empty
    query are dropped; query parameters are sorted; an empty path becomes "/".
    Text that is no http(s) URL stays as it is.
    """
    parts = r"(?i)^(https?)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
    scheme, host, path, query = (F.regexp_extract(url, parts, i) for i in (1, 2, 3, 4))
    scheme = F.lower(scheme)
    host = F.regexp_replace(F.lower(host), F.when(scheme == "https", F.lit(":443$")).otherwise(F.lit(":80$")), F.lit(""))
    fields = F.array_sort(F.filter(F.split(F.substr(query, F.lit(2)), "&"), lambda x: x != ""))
    query = F.when(F.size(fields) > 0, F.concat(F.lit("?"), F.array_join(fields, "&"))).otherwise("")
    whole = F.concat(scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path), query)
    return F.when(url.rlike(parts), whole).otherwise(url)


def resolve_revisits(records: DataFrame, id_col: str = "record_id", url_col: str = "url", time_col: str = "time",
                     status_col: str = "status", headers_col: str = "headers") -> DataFrame:
    """Find the full response behind every not-modified record.

    ``headers`` maps lower-case names to values; status 200 marks full responses
    and 304 revisits.  Returns one row per revisit: record_id, canonical,
    response_id, outcome and headers.  The outcome is "resolved"; "changed" if
    the latest earlier response has another etag or, where one of the two has
    none, another last-modified time; or "missing" if no response is earlier.
    A revisit without validators resolves.  At equal times a response comes
    first, and of several the one with the largest id counts.  Revisits without
    URL or time are missing.  The content itself is never moved.
    """
    records = pick(records, record_id=id_col, url=url_col, time=time_col, status=status_col, headers=headers_col)
    records = records.filter(F.col("status").isin(200, 304)).withColumn("canonical", canonical_url(F.col("url")))
    full = (F.col("status") == 200) & F.col("canonical").isNotNull() & F.col("time").isNotNull()
    response = F.when(full, F.struct("record_id", "headers"))
    # A range partitioning cuts a URL with very many records by time.  Each piece is
    # searched on its own and told the last response of the pieces before it.
    order = ["canonical", "time", F.col("status"), "record_id"]
    pieces = materialize(records.withColumn("response", response).repartitionByRange(*order)
                         .withColumn("piece", F.spark_partition_id()), "archive-pieces")
    up_to = Window.partitionBy("canonical", "piece").orderBy("time", "status", "record_id")
    ends = pieces.groupBy("canonical", "piece").agg(
        F.max_by("response", F.when(full, F.struct("time", "record_id"))).alias("end"))
    before = Window.partitionBy("canonical").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (ends.withColumn("earlier", F.last("end", ignorenulls=True).over(before)).filter("earlier IS NOT NULL")
               .select("canonical", "piece", "earlier"))
    found = (pieces.withColumn("within", F.last("response", ignorenulls=True).over(up_to)).filter("status = 304")
             .join(earlier, ["canonical", "piece"], "left")
             .withColumn("found", F.when(F.col("time").isNotNull(), F.coalesce("within", "earlier"))))

    stored, own = F.col("found.headers"), F.col("headers")
    # Weak etags name the same content as strong ones here: W/"x" equals "x".
    stored_tag, own_tag = (F.regexp_replace(F.trim(h["etag"]), "^W/", "") for h in (stored, own))
    same_tag, same_time = stored_tag == own_tag, stored["last-modified"] == own["last-modified"]
    outcome = (F.when(F.col("found").isNull(), "missing")
               .when(F.coalesce(same_tag, same_time, F.lit(True)), "resolved").otherwise("changed"))
    permitted = F.map_filter(own, lambda name, value: name.isin(*PERMITTED_HEADERS) & value.isNotNull())
    permitted = F.coalesce(permitted, F.create_map().cast("map<string,string>"))
    kept = F.map_filter(F.coalesce(stored, F.create_map().cast("map<string,string>")),
                        lambda name, _: ~F.array_contains(F.map_keys(permitted), name))
    return (found.withColumn("outcome", outcome)
            .select("record_id", "canonical", F.when(F.col("outcome") != "missing", F.col("found.record_id")).alias("response_id"),
                    "outcome", F.when(F.col("outcome") == "resolved", F.map_concat(kept, permitted)).alias("headers")))
