"""Find personal data in texts, by fixed forms and by learned context.

Mail addresses, IP addresses, card and phone numbers have forms of their own. They seed
a search for identifiers without one: the words before a seed are a lexical pattern, and
other identifier-like strings that follow the same words are its instances. A pattern is scored by
how many of its instances are known. Those of good patterns become known too and may prove further
patterns, whose other instances are found in the next turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import stored

KINDS = ("email", "ip", "card", "phone")  # in this order where spans begin together
ROUNDS = 5  # turns in which patterns find instances and these make more patterns known, at most
MIN_KNOWN = 5  # different known instances that a pattern needs
MIN_SHARE = 0.8  # of a pattern's instances that must be known; the others speak against it

# The forms, written with possessive repeats and a guard against starting inside a run, so
# that long texts are read once. Nothing that they may match is lost by either.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_VALID = {
    "email": "true",
    "ip": r"forall(split(part, '[.]'), x -> length(ltrim('0', x)) < 4 and coalesce(try_cast(x as int), 0) < 256)",
    "card": r"length(translate(part, ' -', '')) between 12 and 19 and luhn_check(translate(part, ' -', ''))",
    "phone": r"length(regexp_replace(part, '[^0-9]', '')) between 9 and 15",
}
# A string that may identify somebody: letters, digits and joining signs.
_TOKEN = r"(?<![\p{L}\p{N}@._%+/-])[\p{L}\p{N}][\p{L}\p{N}@._%+/-]{4,62}[\p{L}\p{N}](?![\p{L}\p{N}@._%+/-])"
_TOKEN_VALID = "length(regexp_replace(part, '[^0-9]', '')) >= 5"


def _matches(kind: str, form: str, valid: str) -> str:
    """SQL for the valid matches of a form in ``text``: an array of kind, start, end and value.

    Marks are put around the matches and the text is split at them; every other part is a
    match, and the lengths of the parts give the places, in code points.
    """
    span = "struct<kind:string,start:int,end:int,value:string>"
    form = form.replace("\\", "\\\\").replace("'", "\\'")
    return f"""
      aggregate(split(regexp_replace(text, '{form}', '\\u0001$0\\u0001'), '\\u0001'),
        cast(named_struct('at', 0, 'match', false, 'found', array()) as struct<at:int,match:boolean,found:array<{span}>>),
        (a, part) -> named_struct('at', a.at + length(part), 'match', not a.match, 'found',
          if(a.match and {valid}, concat(a.found, array(named_struct('kind', '{kind}', 'start', a.at, 'end', a.at + length(part), 'value', part))), a.found)),
        a -> a.found)"""


def _before(start: str) -> str:
    """SQL for the last word before a place and what stands between them."""
    return f"lower(regexp_extract(substring(text, greatest(1, {start} - 31), least(32, {start})), '[\\\\p{{L}}]+[^\\\\p{{L}}\\\\p{{N}}]*$', 0))"


def find_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns the id, ``base`` (valid matches of ``FORMS``, leftmost first and without overlaps of a
    kind) and ``learned`` (further identifiers, none of which overlaps a base span). Both are arrays of
    ``start``, ``place`` of the kind, ``kind`` and ``end``, sorted, in code points from 0 with the end
    excluded. Null and empty texts have none.
    """
    # The mark must not occur in a text; the sign that takes its place is of the same length and in no form.
    text = F.translate(F.coalesce(F.col(text_column).cast("string"), F.lit("")), "\x01", "\x02")
    texts = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), text.alias("text"))
    base = "concat(" + ", ".join(_matches(k, FORMS[k], _VALID[k]) for k in KINDS) + ")"
    tokens = _matches("identifier", _TOKEN, _TOKEN_VALID)
    found = (
        texts.withColumn("base", F.expr(base)).withColumn("tokens", F.expr(tokens))
        .withColumn("tokens", F.expr("filter(tokens, t -> not exists(base, b -> b.start < t.end and t.start < b.end))"))
        .withColumn("base", F.expr(f"transform(base, s -> struct(s.kind as kind, s.start as start, s.end as end, s.value as value, {_before('s.start')} as before))"))
        .withColumn("tokens", F.expr(f"transform(tokens, s -> struct(s.kind as kind, s.start as start, s.end as end, s.value as value, {_before('s.start')} as before))"))
        .drop("text")
    )
    found = stored(found, "spans")

    seen = found.select("row", F.explode(F.concat("base", "tokens")).alias("s")).select("row", "s.*").where("before != ''")
    seed = F.col("kind") != "identifier"
    edges = stored(seen.groupBy("before", "value").agg(F.max(seed).alias("seed")), "patterns")
    known = stored(edges.groupBy("value").agg(F.max("seed").alias("seed")).where("seed").select("value"), "known")
    learned = known.limit(0)
    for _ in range(ROUNDS):
        marked = edges.join(known.withColumn("known", F.lit(True)), "value", "left")
        score = marked.groupBy("before").agg(F.count("known").alias("known"), F.count("*").alias("all"))
        trusted = score.where(f"known >= {MIN_KNOWN} and known >= {MIN_SHARE} * all and known < all").select("before")
        new = stored(marked.where("known is null").join(trusted, "before", "left_semi").select("value").distinct(), "learned")
        if new.isEmpty():
            break
        learned, known = learned.union(new), known.union(new)
    added = (
        found.select("row", F.explode("tokens").alias("s")).select("row", "s.*").join(learned, "value", "left_semi")
        .groupBy("row").agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("place"), "kind", "end")).alias("learned"))
    )
    order = "array_position(array(" + ", ".join(f"'{k}'" for k in KINDS) + "), s.kind)"
    plain = f"array_sort(transform(base, s -> struct(s.start as start, int({order}) - 1 as place, s.kind as kind, s.end as end)))"
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_column), F.expr(plain).alias("base"), F.array_sort(F.coalesce("learned", F.array())).alias("learned")
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and spans of the personal data in all documents."""
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return find_spans(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(joined.format("base")), 256).alias("base_sha256"),
        F.expr(joined.format("array_sort(concat(base, learned))")).alias("spans"),
    )
