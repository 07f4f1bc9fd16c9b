"""Case-insensitive regular-expression search over titles.

Phrases are Java regular expressions matched anywhere in a title, ignoring
case with Unicode folding.  Testing every phrase against every title is
quadratic, so matching first looks up short literals:

1. From each alternative of a phrase, take the literal runs it certainly
   requires (letters, digits and spaces outside quantified atoms, groups and
   classes), whole or in pieces of the longest indexed size that fits.  A dot
   between two of them gives one more, such as ``g.een``.
2. Count how many titles hold each of these literals after case folding.
3. Join each alternative with the titles holding its rarest literal, then
   confirm with the whole phrase unless the literal is all there is to it.

Long literals keep the pairs to confirm near the number of real matches, which
short ones would exceed ever further as phrases and titles grow.

Only phrases with an alternative that requires no literal (such as ``.*`` or
``a|``) are tested against every title, block by block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.expressions import event_type, is_true, strip_ws
from inkwell.functions.ranking import carry_last
from inkwell.session import materialize


def _case_variants() -> dict[str, str]:
    """Letters that equal another one when case is ignored, though their lower-case forms differ (such as the long s)."""
    found = {"\u0130": "i", "\u03a3": "\u03c3"}
    for c in map(chr, range(0x80, 0x20000)):
        lower = c.upper().lower()
        if len(lower) == 1 and lower != c.lower():
            found.setdefault(c, lower)
    return found


CASE_VARIANTS = _case_variants()

# A phrase that still has any of these once simple groups are gone has structure the literal extractor does not read.
UNINDEXED = r"[()\[\]\\{}]"
NESTED_GROUPS = 3

# Sizes of indexed literals; any run is covered by pieces of one size.
GRAM_SIZES = (1, 2, 3, 4, 5, 6, 8, 12)
# Sizes of what follows the dot in literals such as ``g.een``.
AFTER_DOT_SIZES = (1, 2, 3, 5)
# Characters that can be part of a literal: those that stand for themselves in every pattern.
LITERAL = r"a-z0-9 \x{80}-\x{10FFFF}"
# Takes the place of text of unknown length.
UNKNOWN = "\x01"
# Literals are first told apart by this many masks of 64 bits, a bound that makes the filter safe to broadcast.
GRAM_MASKS = 1 << 18

# Phrases are sent to the titles in parts of about this many characters, so that no title is shuffled once for each of its matches.
SENT_CHARS = 1 << 26


def fold(c: Column) -> Column:
    """Case folding that makes characters equal which a pattern that ignores case takes for equal."""
    return F.lower(F.translate(c, "".join(CASE_VARIANTS), "".join(CASE_VARIANTS.values())))


def regex_of(phrase: Column, literal: bool = False) -> Column:
    """The pattern a phrase stands for; with ``literal`` every character stands for itself."""
    if literal:
        phrase = F.concat(F.lit(r"\Q"), F.replace(phrase, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit("(?iu)"), phrase)


def is_valid_pattern(phrase: Column) -> Column:
    """True when the phrase compiles as a Java regular expression."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"),
                         regex_of(phrase)).isNotNull()


def _title_grams(text: Column) -> Column:
    """All distinct literals of an indexed size that a folded title holds."""
    plain = [F.regexp_extract_all(text, F.lit(f"(?=([{LITERAL}]{{{size}}}))"), F.lit(1)) for size in GRAM_SIZES]
    dotted = [F.regexp_extract_all(text, F.lit(f"(?s)(?=([{LITERAL}].[{LITERAL}]{{{size}}}))"), F.lit(1)) for size in AFTER_DOT_SIZES]
    return F.array_distinct(F.concat(*plain, F.transform(F.concat(*dotted), lambda g: F.overlay(g, F.lit("."), 2, 1))))


def _holding(titles: DataFrame, grams: DataFrame) -> DataFrame:
    """One row per title and ``gram`` it holds, for those in ``grams`` and a few others with the same hash value."""
    value = F.xxhash64("gram")
    mask, bit = F.pmod(value, F.lit(GRAM_MASKS)).alias("_mask"), F.pmod(F.shiftright(value, 20), F.lit(64)).cast("int").alias("_bit")
    masks = grams.select(mask, bit).groupBy("_mask").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))).alias("_bits"))
    rows = titles.select("id", "title", F.explode(_title_grams(F.col("_folded"))).alias("gram")).select("*", mask, bit)
    return rows.join(F.broadcast(masks), "_mask").where(F.getbit("_bits", F.col("_bit")) == 1).select("id", "title", "gram")


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _largest(sizes: tuple[int, ...], length: Column) -> Column:
    return F.greatest(F.lit(sizes[0]), *[F.when(length >= s, F.lit(s)) for s in sizes])


def _pieces(run: Column) -> Column:
    """The run cut into pieces of the largest indexed size that fits; the last one may overlap."""
    return _once(F.length(run), lambda length: _once(_largest(GRAM_SIZES, length), lambda size: F.transform(
        F.sequence(F.lit(0), F.ceil(length / size).cast("int") - 1),
        lambda i: F.substring(run, F.least(i * size, length - size) + 1, size))))


def phrase_grams(phrase: Column, literal: bool = False) -> Column:
    """For each alternative of the phrase, literals of indexed sizes that its matches must contain.

    Every match contains all literals of one alternative.  The list is empty
    when some alternative has no certain literal.  Groups, classes and escaped
    signs count as unknown text, so of ``(foo|bar)baz`` the literal is baz.
    """
    plain = fold(phrase)
    if literal:
        alternatives = F.array(F.translate(plain, ".", UNKNOWN))
    else:
        # A '?' after the bracket sets flags or looks around, unless a ':' follows.
        group = r"\((?:\?:|(?!\?))([^()\[\]\\]*)\)"
        plain = F.regexp_replace(plain, f"^{group}$", "$1")
        for unknown in (r"\\[^a-z0-9]", r"\[[^\[\]\\]+\]", *[group] * NESTED_GROUPS):
            plain = F.regexp_replace(plain, unknown, UNKNOWN)
        # Drop each quantified atom with its quantifier, then split on what is left.
        alternatives = _once(plain, lambda text: F.when(text.rlike(UNINDEXED), F.array(F.lit(""))).otherwise(
            F.split(F.regexp_replace(text, r".[?*+]", UNKNOWN), r"\|")))

    def grams(text: Column) -> Column:
        runs = F.filter(F.split(text, f"[^{LITERAL}]+"), lambda r: F.length(r) > 0)
        dotted = F.regexp_extract_all(text, F.lit(rf"(?=([{LITERAL}]\.[{LITERAL}]+))"), F.lit(1))
        return F.array_distinct(F.concat(F.flatten(F.transform(runs, _pieces)), F.transform(
            dotted, lambda g: F.substring(g, F.lit(1), _largest(AFTER_DOT_SIZES, F.length(g) - 2) + 2))))

    return _once(F.transform(alternatives, grams), lambda found: F.when(
        F.forall(found, lambda g: F.size(g) > 0), found).otherwise(F.array().cast("array<array<string>>")))


def match_titles(phrases: DataFrame, docs: DataFrame, literal: bool = False) -> DataFrame:
    """All (phrase, id, title) where the title matches the phrase.

    ``phrases`` has a ``phrase`` column of distinct, valid patterns, or of
    plain texts with ``literal``; ``docs`` has ``id`` and ``title``.
    """
    # Small tables take long to search, so both are dealt out to all tasks.
    blocks = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p = materialize(phrases.select("phrase").repartition(blocks).select(
        "phrase", phrase_grams(F.col("phrase"), literal).alias("_grams")), "title-search")
    titles = docs.where(F.col("title").isNotNull()).select("id", "title", fold(F.col("title")).alias("_folded")).repartition(blocks)
    pg = p.select("phrase", F.posexplode("_grams").alias("_alternative", "_all")).select(
        "phrase", "_alternative", F.explode("_all").alias("gram"))
    gram_freq = _holding(titles, pg).groupBy("gram").agg(F.count(F.lit(1)).alias("_n"))
    pg = pg.join(gram_freq, "gram", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    # Plain ASCII phrases are compared as text, which takes much less time than a pattern.
    plain = F.col("phrase").rlike(r"^\p{ASCII}*$" if literal else r"^[\p{ASCII}&&[^\\^$.|?*+()\[\]{}]]*$")
    rarest = pg.groupBy("phrase", "_alternative").agg(F.min_by("gram", F.struct("_n", "gram")).alias("gram"), F.min("_n").alias("_n")).where(
        "_n > 0").groupBy("phrase").agg(F.collect_set("gram").alias("_any")).select("phrase", "_any", F.posexplode("_any").alias("_at", "gram"))
    # A title that holds the literals of several alternatives counts once, for the first of them.
    earlier = F.when(F.col("_at") > 0, F.concat(F.lit("(?s)"), F.array_join(F.slice("_any", F.lit(1), F.col("_at")), "|")))
    rarest = materialize(rarest.select("phrase", "gram", earlier.alias("_earlier"), F.when(plain, F.lower("phrase")).alias("_plain")), "title-search")
    chars = rarest.agg(F.sum(F.length(F.concat_ws("", *rarest.columns)) + 32)).first()[0] or 0
    folded = fold(F.col("title"))
    matches = F.regexp_like(F.col("title"), regex_of(F.col("phrase"), literal))
    parts = -(-chars // SENT_CHARS) or 1

    def confirmed(part: int) -> DataFrame:
        # Titles come along, so that no pair has to look its title up.
        sent = rarest.where(F.pmod(F.xxhash64("phrase"), F.lit(parts)) == part)
        return _holding(titles, sent).join(F.broadcast(sent), "gram").where(
            F.col("_earlier").isNull() | ~F.regexp_like(folded, F.col("_earlier"))).where(
            F.when(F.col("_plain") == F.col("gram"), True).when(F.col("_plain").isNotNull(), F.contains(folded, F.col("_plain")))
            .otherwise(matches)).select("phrase", "id", "title")

    # Phrases without a literal meet every title, one block of titles at a time.
    scanned = p.where(F.size("_grams") == 0).select(
        "phrase", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    blocked = titles.withColumn("_block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    found = blocked.join(scanned.hint("shuffle_hash"), "_block").where(matches).select("phrase", "id", "title")
    return reduce(DataFrame.unionByName, map(confirmed, range(parts)), found)


def distinct_phrases(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the distinct non-NULL phrases into valid and invalid patterns."""
    ph = searches.where(F.col("phrase").isNotNull()).select("phrase").distinct()
    ph = ph.withColumn("_ok", is_valid_pattern(F.col("phrase")))
    return ph.where("_ok").select("phrase"), ph.where(~F.col("_ok")).select("phrase")


def search_success(searches: DataFrame, posts: DataFrame, activity: DataFrame) -> DataFrame:
    """Per phrase, taken as plain text: its searches, the published posts it finds, and searches that led to one.

    Phrases are trimmed and lower-cased; NULL phrases are ignored.  A view
    belongs to the same user's latest search at or before it, however long
    ago, and a search succeeded if a view of a post that it finds belongs to it.
    """
    asked = searches.where(F.col("phrase").isNotNull()).withColumn("phrase", F.lower(strip_ws("phrase")))
    totals = asked.groupBy("phrase").agg(F.count(F.lit(1)).alias("searches"))
    titles = posts.where(is_true("is_published")).select(F.col("post_id").alias("id"), F.lower("title").alias("title"))
    holds = F.contains(F.col("title"), F.col("phrase"))
    matching = match_titles(totals.select("phrase"), titles, literal=True).where(holds).groupBy("phrase").agg(F.count(F.lit(1)).alias("matching_posts"))

    # One time line per user: searches come before views of the same instant.
    events = asked.select("user_id", F.col("searched_at").alias("at"), "search_id", "phrase", F.lit(None).cast("bigint").alias("id"))
    views = activity.where((event_type() == "view") & F.col("post_id").isNotNull()).select(
        "user_id", F.col("ts").alias("at"), F.lit(None).cast("bigint").alias("search_id"), F.lit(None).cast("string").alias("phrase"),
        F.col("post_id").alias("id"))
    line = carry_last(events.unionByName(views), ["user_id"], [F.col("at").asc(), F.col("search_id").asc_nulls_last()],
                      F.when(F.col("search_id").isNotNull(), F.struct("search_id", "phrase")), "_search")
    led = line.where("id is not null and _search is not null").select("id", "_search.*").distinct().join(titles, "id").where(holds)
    led = led.select("phrase", "search_id").distinct().groupBy("phrase").agg(F.count(F.lit(1)).alias("successful_searches"))
    return totals.join(matching, "phrase", "left").join(led, "phrase", "left").select(
        "phrase", "searches", *[F.coalesce(k, F.lit(0)).alias(k) for k in ("matching_posts", "successful_searches")])


SEARCH_SUCCESS_SQL = """
WITH s AS (SELECT search_id, user_id, searched_at, lower(regexp_replace(phrase, '^\\s+|\\s+$', '', 'g')) AS phrase
           FROM searches WHERE phrase IS NOT NULL),
t AS (SELECT post_id, lower(title) AS title FROM posts WHERE is_published = true),
v AS (SELECT DISTINCT user_id, ts, post_id FROM activity
      WHERE lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) = 'view'),
a AS (SELECT v.post_id, v.ts, v.user_id, arg_max({'i': s.search_id, 'p': s.phrase}, (s.searched_at, s.search_id)) AS s
      FROM v JOIN s ON s.user_id = v.user_id AND s.searched_at <= v.ts GROUP BY ALL),
g AS (SELECT a.s.p AS phrase, COUNT(DISTINCT a.s.i) AS n FROM a JOIN t USING (post_id)
      WHERE contains(t.title, a.s.p) GROUP BY 1),
d AS (SELECT phrase, COUNT(*) AS n FROM s GROUP BY phrase),
m AS (SELECT d.phrase, COUNT(*) AS n FROM d JOIN t ON contains(t.title, d.phrase) GROUP BY d.phrase)
SELECT d.phrase, d.n, COALESCE(m.n, 0), COALESCE(g.n, 0) FROM d LEFT JOIN m USING (phrase) LEFT JOIN g USING (phrase)
"""
