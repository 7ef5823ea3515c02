"""Sale search: keyword hits, BM25 relevance, facets, shares and pages.

Tokens: lower-cased text, one token per Han character and one per maximal
run of other letters or digits.  A sale row hits when its ``dt`` is the
day asked for and every distinct keyword token occurs among the tokens of
its ``sku_name``; a keyword without tokens finds nothing.

Relevance is BM25 (k1 = 1.2, b = 0.75) with statistics over all sale
rows, rounded to 6 decimals.  Scores are column expressions evaluated in
the JVM: the per-keyword document frequencies travel as a small map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.functions.shares import share_percent
from shopflow.functions.text import distinct_tokens, tokens

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6
AGE_BANDS = (("<20", None, 20), ("20-29", 20, 30), (">=30", 30, None))


def keyword_tokens(keyword: Column) -> Column:
    return distinct_tokens(keyword)


def with_tokens(sales: DataFrame) -> DataFrame:
    return sales.withColumn("tokens", tokens(F.col("sku_name")))


def contains_all(query: Column, doc_tokens: Column) -> Column:
    """True when the query has tokens and all of them occur in the document."""
    return (F.size(query) > 0) & (F.size(F.array_except(query, doc_tokens)) == 0)


def corpus_stats(sales: DataFrame) -> tuple[int, float]:
    """(N, mean token count) over all sale rows: one scalar aggregate."""
    row = with_tokens(sales).agg(F.count("*").alias("n"),
                                 F.avg(F.size("tokens")).alias("avglen")).first()
    return int(row["n"]), float(row["avglen"] or 0.0)


def document_frequencies(sales: DataFrame, terms: DataFrame) -> DataFrame:
    """df(t) for the tokens in ``terms`` (column ``token``) over all sale rows."""
    doc_terms = (sales.select(F.explode(distinct_tokens(F.col("sku_name"))).alias("token"))
                 .join(terms.select("token").distinct(), "token", "left_semi"))
    return doc_terms.groupBy("token").agg(F.count("*").alias("df"))


def bm25(query: Column, doc_tokens: Column, df_map: Column, n: int, avglen: float) -> Column:
    """BM25 score of a document for distinct query tokens, rounded to 6 decimals."""
    doc_len = F.size(doc_tokens).cast("double")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * doc_len / F.lit(avglen if avglen else 1.0))

    def term(acc, t):
        df = F.element_at(df_map, t).cast("double")
        idf = F.log(F.lit(1.0) + (F.lit(float(n)) - df + 0.5) / (df + 0.5))
        tf = F.size(F.filter(doc_tokens, lambda x: x == t)).cast("double")
        return acc + idf * tf * F.lit(K1 + 1) / (tf + norm)

    return F.round(F.aggregate(query, F.lit(0.0), term), SCORE_DECIMALS)


# ------------------------------------------------------------ one search

def search_hits(sales: DataFrame, date: str, keyword: str | None) -> DataFrame:
    """Sale rows of ``date`` whose product name holds every keyword token (a scan filter)."""
    query = keyword_tokens(F.lit(keyword).cast("string"))
    return (with_tokens(sales)
            .where((F.col("dt") == F.lit(date).cast("date"))
                   & F.coalesce(contains_all(query, F.col("tokens")), F.lit(False))))


def keyword_statistics(sales: DataFrame, keyword: str | None) -> tuple[int, float, Column]:
    """(N, mean token count, literal map token -> df) for one keyword, in one pass over the sales.

    The keyword is tokenized by Spark itself, so query and documents share
    one tokenizer; the map has one entry per distinct keyword token.
    """
    spark = sales.sparkSession
    terms = spark.range(1).select(keyword_tokens(F.lit(keyword).cast("string")).alias("q")).first()["q"] or []
    aggs = [F.count("*").alias("n"), F.avg(F.size("tokens")).alias("avglen")]
    aggs += [F.count_if(F.array_contains("tokens", F.lit(t))).alias(f"df{i}") for i, t in enumerate(terms)]
    row = with_tokens(sales).agg(*aggs).first()
    if terms:
        df_map = F.create_map(*[x for i, t in enumerate(terms) for x in (F.lit(t), F.lit(int(row[f"df{i}"])))])
    else:
        df_map = F.create_map().cast("map<string,bigint>")
    return int(row["n"]), float(row["avglen"] or 0.0), df_map


def scored_hits(sales: DataFrame, date: str, keyword: str | None) -> DataFrame:
    """Hits with their BM25 ``score``."""
    n, avglen, df_map = keyword_statistics(sales, keyword)
    query = keyword_tokens(F.lit(keyword).cast("string"))
    return search_hits(sales, date, keyword).withColumn(
        "score", bm25(query, F.col("tokens"), df_map, n, avglen))


def ranked_page(scored: DataFrame, page: int, size: int) -> DataFrame:
    """Ranks (page-1)*size+1 .. page*size by score desc, then order_detail_id.

    Sort-with-offset-and-limit keeps only page*size rows per task before the
    final merge, however many hits there are.
    """
    if page < 1 or size < 1:
        return scored.limit(0).select(F.lit(0).alias("rank"), "order_detail_id", "score",
                                      "sku_name", "user_id", "sku_price")
    offset = (page - 1) * size
    order = [F.desc("score"), F.asc("order_detail_id")]
    top = scored.orderBy(*order).offset(offset).limit(size)
    # At most ``size`` rows reach this single-partition numbering.
    rank = (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int")
    return top.select(rank.alias("rank"), "order_detail_id", "score", "sku_name", "user_id", "sku_price")


def gender_terms(hits: DataFrame, size: int = 2) -> DataFrame:
    """The ``size`` most frequent non-NULL genders among hits, ties by gender."""
    return (hits.where(F.col("user_gender").isNotNull())
            .groupBy(F.col("user_gender").alias("gender")).agg(F.count("*").alias("hits"))
            .orderBy(F.desc("hits"), F.asc("gender")).limit(size))


def age_terms(hits: DataFrame, size: int = 120) -> DataFrame:
    """The ``size`` most frequent non-NULL ages among hits, ties by age."""
    return (hits.where(F.col("user_age").isNotNull())
            .groupBy(F.col("user_age").alias("age")).agg(F.count("*").alias("hits"))
            .orderBy(F.desc("hits"), F.asc("age")).limit(size))


def _band(age: Column, lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (age >= lo)
    if hi is not None:
        cond = cond & (age < hi)
    return cond


def _shares(terms: DataFrame, key: str, total: DataFrame, buckets) -> DataFrame:
    """Percent of all hits per bucket, from facet terms and the hit total.

    Terms and the total are stacked and folded by one global aggregation,
    then unpivoted to one row per bucket.
    """
    stacked = (terms.select(F.col(key).alias("k"), F.col("hits").cast("bigint").alias("n"),
                            F.lit(False).alias("is_total"))
               .unionByName(total.select(F.lit(None).cast(terms.schema[key].dataType).alias("k"),
                                         F.col("total").cast("bigint").alias("n"),
                                         F.lit(True).alias("is_total"))))
    tot = F.coalesce(F.sum(F.when(F.col("is_total"), F.col("n"))), F.lit(0))
    sums = [F.coalesce(F.sum(F.when(~F.col("is_total") & cond(F.col("k")), F.col("n"))), F.lit(0))
            for _, cond in buckets]
    folded = stacked.agg(F.array(*[
        F.struct(F.lit(label).alias("label"), share_percent(n, tot).alias("pct"))
        for (label, _), n in zip(buckets, sums)]).alias("rows"))
    return folded.select(F.inline("rows"))


def age_share(terms: DataFrame, total: DataFrame) -> DataFrame:
    """Rows '<20', '20-29', '>=30': each band's percent of all hits (NULL ages count in total only)."""
    buckets = [(label, (lambda lo, hi: lambda a: _band(a, lo, hi))(lo, hi)) for label, lo, hi in AGE_BANDS]
    return _shares(terms, "age", total, buckets).select(F.col("label").alias("band"), "pct")


def gender_share(terms: DataFrame, total: DataFrame) -> DataFrame:
    """Rows 'M' and 'F': percent of all hits bought by each (0 when not among the terms)."""
    buckets = [(g, (lambda g: lambda k: k == F.lit(g))(g)) for g in ("M", "F")]
    return _shares(terms, "gender", total, buckets).select(F.col("label").alias("gender"), "pct")


def hit_total(hits: DataFrame) -> DataFrame:
    return hits.agg(F.count("*").alias("total"))


def figure_counts() -> dict[str, Column]:
    """What a report counts among lines: all of them, each age band and each gender."""
    age = F.col("user_age")
    counts = {"total": F.count("*")}
    counts |= {name: F.count_if(_band(age, lo, hi))
               for name, (_, lo, hi) in zip(("age_under_20", "age_20_29", "age_30_up"), AGE_BANDS)}
    return counts | {name: F.count_if(F.col("user_gender") == F.lit(g))
                     for name, g in (("male_pct", "M"), ("female_pct", "F"))}


# ------------------------------------------------- many searches at once

def parse_requests(requests: DataFrame) -> DataFrame:
    """Search requests with the day parsed ('yyyy-MM-dd' only) and distinct keyword tokens."""
    day = F.when(F.col("dt").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("dt").try_cast("date"))
    query = F.coalesce(keyword_tokens(F.col("keyword")), F.array().cast("array<string>"))
    return requests.select("req_id", day.alias("day"), query.alias("q"),
                           F.col("startpage").alias("page"), "size")


def title_hits(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """The product names that each search finds on its day, with their score and figure counts.

    ``searches`` has ``search`` (its number), ``day`` and the words ``q``.
    Lines of one name and day are counted first, as they hit and score alike.
    Candidates come from an equi-join on (day, the search's rarest word);
    containment of all words is then checked on the candidate, so a common
    word does not multiply the join. Scores use the whole table's statistics.
    """
    n, avglen = corpus_stats(sales)
    terms = searches.select("search", F.explode("q").alias("token"))
    known = F.struct("token", F.coalesce("df", F.lit(0)).alias("df"))
    per_search = (terms.join(document_frequencies(sales, terms), "token", "left").groupBy("search").agg(
        F.map_from_entries(F.collect_list(known)).alias("df_map"),
        F.min_by("token", F.struct(F.coalesce("df", F.lit(0)), "token")).alias("rarest")))
    days = searches.select(F.col("day").alias("dt")).distinct()
    counts = figure_counts()
    titles = (with_tokens(sales.join(days, "dt", "left_semi").groupBy("dt", "sku_name")
                          .agg(*[c.alias(name) for name, c in counts.items()]))
              .withColumn("token", F.explode(F.array_distinct("tokens"))))
    return (searches.join(per_search, "search")
            .join(titles, (F.col("day") == F.col("dt")) & (F.col("rarest") == F.col("token")))
            .where(contains_all(F.col("q"), F.col("tokens")))
            .select("search", "dt", "sku_name", bm25(F.col("q"), F.col("tokens"), F.col("df_map"), n, avglen).alias("score"),
                    *counts))


def ranked_lines(sales: DataFrame, hits: DataFrame, depths: DataFrame) -> DataFrame:
    """The first ``depth`` lines of each search by score, then order_detail_id: search, rank, order_detail_id.

    ``hits`` are names as of ``title_hits``. How many lines score higher is known
    from their counts, so of a name only the lines that can come up are ranked.
    """
    most = int(depths.agg(F.max("depth")).first()[0] or 0)
    by_score, tied = Window.partitionBy("search").orderBy(F.desc("score")), Window.partitionBy("search", "score")
    ahead = (hits.select("search", "dt", "sku_name", "score",
                         (F.sum("total").over(by_score) - F.sum("total").over(tied)).alias("ahead"))
             .join(depths, "search").where(F.col("ahead") < F.col("depth")))
    numbered = (sales.select("dt", "sku_name", "order_detail_id", F.row_number().over(
        Window.partitionBy("dt", "sku_name").orderBy("order_detail_id")).alias("nth")).where(F.col("nth") <= most))
    lines = ahead.join(numbered, ["dt", "sku_name"]).where(F.col("nth") <= F.col("depth") - F.col("ahead"))
    rank = F.col("ahead") + F.row_number().over(tied.orderBy("order_detail_id"))
    return lines.withColumn("rank", rank).where(F.col("rank") <= F.col("depth")).select("search", "rank", "order_detail_id")


def answer_requests(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """The sale report of every request in one batch.

    Requests for the same day and words are one search, which is answered once
    and as deep as the last page asked for; each request then takes its page.
    """
    reqs = (parse_requests(requests).where(F.col("day").isNotNull() & (F.size("q") > 0))
            .withColumn("q", F.array_sort("q")))
    last = F.when(F.col("page") >= 1, F.col("page").cast("bigint") * F.col("size"))
    searches = reqs.groupBy("day", "q").agg(F.min("req_id").alias("search"), F.max(last).alias("depth")).checkpoint()
    asked = reqs.join(searches.drop("depth"), ["day", "q"]).select("req_id", "search", "page", "size")
    hits = title_hits(sales, searches.drop("depth")).checkpoint()

    sums = hits.groupBy("search").agg(*[F.sum(name).alias(name) for name in figure_counts()])
    shares = [name for name in figure_counts() if name != "total"]
    figures = asked.join(sums, "search").select(
        "req_id", "total", *[share_percent(F.col(name), F.col("total")).alias(name) for name in shares])

    first = (F.col("page").cast("bigint") - 1) * F.col("size")
    pages = (asked.where(F.col("page") >= 1).join(ranked_lines(sales, hits, searches.select("search", "depth")), "search")
             .where((F.col("rank") > first) & (F.col("rank") <= first + F.col("size")))
             .groupBy("req_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "order_detail_id"))).alias("p"))
             .select("req_id", F.transform("p", lambda x: x["order_detail_id"]).alias("page_ids")))

    return (requests.select("req_id").join(figures, "req_id", "left").join(pages, "req_id", "left")
            .select("req_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in shares],
                    F.coalesce("page_ids", F.array().cast("array<string>")).alias("page_ids")))
