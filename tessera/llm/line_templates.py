"""Line dedup by log templates: lines that recur across documents are dropped.

A line's place in the template tree has a fixed depth: its number of words, its
first words, and four stretches of the words after them.  Words with a digit
count as variable fields among words without.  Two lines have one template if they agree in all of
this, or in all but one stretch, which is then a variable field too.  The tree
is kept as hashes of its paths, so a template is a group of equal keys and
counting the documents of a template is an ordinary aggregation.

A short line says too little to be dropped for its template alone.  It goes with
the rest of its document: if no long line is left, the short ones that the
earlier document has word for word are dropped too, so nothing is left of a copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import require_checkpoint_dir

FIELD = "<*>"
LEADING_WORDS = 3
STRETCHES = 4
# A template with this many fixed words recurs with its second document, one with fewer with its tenth.
DISTINCTIVE_WORDS = 12
DOCUMENTS = 2
DOCUMENTS_IF_SHORT = 10


def template_words(line: Column) -> Column:
    """Words of a line, with variable fields for those that hold digits."""
    # Where most words have digits there is no text to vary them in, and they count as they stand.
    fixed = F.regexp_count(line, F.lit(r"(?<!\S)[^\s0-9]+(?!\S)"))
    fields = line.rlike("[0-9]") & (2 * fixed >= F.regexp_count(line, F.lit(r"\S+")))
    masked = F.when(fields, F.regexp_replace(line, r"\S*[0-9]\S*", FIELD)).otherwise(line)
    return F.split(F.trim(F.regexp_replace(masked, r"\s+", " ")), " ")


def template_parts(words: Column, distinctive_words: int = DISTINCTIVE_WORDS) -> tuple[Column, Column]:
    """What the templates of a line with these words are made of: ``parts`` and ``short``.

    ``parts`` are hashes of the first words and of the four stretches.  ``short``
    tells of the template of the whole line, then of those that leave one stretch
    open, whether they fix few words; a line of few words has only the first.
    """
    n, fixed = F.size(words), F.size(F.array_remove(words, FIELD))
    step = F.greatest(F.ceil((n - LEADING_WORDS) / STRETCHES).cast("int"), F.lit(0))
    stretches = [F.slice(words, step * k + 1 + LEADING_WORDS, step) for k in range(STRETCHES)]
    parts = F.array(F.xxhash64(n, F.slice(words, 1, LEADING_WORDS)), *(F.xxhash64(s) for s in stretches))
    whole = fixed < distinctive_words
    # Only words that the template fixes count, so that all its lines agree on whether it is short.
    open_ = [fixed - F.size(F.array_remove(s, FIELD)) < distinctive_words for s in stretches]
    return parts, F.when(n >= LEADING_WORDS + STRETCHES, F.array(whole, *open_)).otherwise(F.array(whole))


def template_halves(parts: Column, short: Column) -> Column:
    """A line's halves, of which lines of one template share one: ``array<struct<half, left, right, short>>``.

    A half is the first words with two of the stretches; ``left`` and ``right``
    are the other two.  A template leaves one stretch open at most, so its lines
    agree in the half without that stretch.
    """
    lead, a, b, c, d = (parts[i] for i in range(1 + STRETCHES))

    def half(k: int, fixed: list[Column], left: Column, right: Column, short: list[Column]) -> Column:
        return F.struct(F.xxhash64(F.lit(k), lead, *fixed).alias("half"), left.alias("left"), right.alias("right"),
                        F.array(*short).alias("short"))

    first = half(0, [a, b], c, d, [F.get(short, F.lit(k)) for k in (0, 3, 4)])
    second = half(1, [c, d], a, b, [F.lit(None).cast("boolean"), *(F.get(short, F.lit(k)) for k in (1, 2))])
    return F.when(F.size(short) > 1, F.array(first, second)).otherwise(F.array(first))


def half_keys(half: Column, left: Column, right: Column, short: Column) -> Column:
    """Keys of the templates that contain a half: ``array<struct<key, short>>``."""
    fixed = [(left, right), (right,), (left,)]
    keys = [F.struct(F.xxhash64(F.lit(k), half, *f).alias("key"), short[k].alias("short")) for k, f in enumerate(fixed)]
    return F.filter(F.array(*keys), lambda key: key["short"].isNotNull())


def template_keys(line: Column, distinctive_words: int = DISTINCTIVE_WORDS) -> Column:
    """Keys of the templates that a line may have: ``array<struct<key, short>>``, empty for a blank line."""
    halves = F.transform(F.array(template_words(line)), lambda words: template_halves(*template_parts(words, distinctive_words)))[0]
    found = F.flatten(F.transform(halves, lambda h: half_keys(h["half"], h["left"], h["right"], h["short"])))
    return F.when(F.trim(line) == "", F.array().cast("array<struct<key:bigint,short:boolean>>")).otherwise(found)


def _recurring_templates(lines: DataFrame, documents: int, documents_if_short: int) -> DataFrame:
    """``(id, at, key, first)`` of lines whose template recurs; ``first`` is the first document that has it.

    Lines meet by their halves, each of which is sent once.  Keys are made only
    where another document has the half, and all lines of a key are then in one place.
    """
    halves = lines.select("id", "at", F.inline(template_halves(F.col("parts"), F.col("short"))))
    same_half = Window.partitionBy("half")
    shared = (halves.withColumns({"first": F.min("id").over(same_half), "last": F.max("id").over(same_half)})
              .where(F.col("first") < F.col("last")))
    keys = shared.select("id", "at", "half", F.inline(half_keys(*(F.col(c) for c in ("half", "left", "right", "short")))))
    same_key = Window.partitionBy("half", "key")
    needed = F.when(F.col("short"), documents_if_short).otherwise(documents)
    return (keys.withColumn("document", F.dense_rank().over(same_key.orderBy("id")))
            .withColumns({"first": F.min("id").over(same_key), "documents": F.max("document").over(same_key)})
            .where(F.col("documents") >= F.greatest(needed, F.lit(2)))
            .select("id", "at", "key", "first"))


def _lost_lines(lines: DataFrame) -> DataFrame:
    """``(id, at, source)`` of lines that go, from ``lines(id, at, key, first)`` of recurring templates.

    A line goes for a line of the same template in the first document that has
    one, but only if that line stays.  It may have gone for another template
    that both share no words of; the lines that counted on it are then looked at
    again among themselves.
    """
    lost = []
    while True:
        lines = lines.withColumn("behind", F.min("first").over(Window.partitionBy("id", "at")) < F.col("id"))
        held = lines.where(~F.col("behind")).select("key", F.lit(True).alias("held")).distinct()
        judged = (lines.where("behind").join(held, "key", "left").groupBy("id", "at")
                  .agg(F.max(F.when(F.col("held") & (F.col("first") < F.col("id")), F.col("first"))).alias("source"), F.collect_set("key").alias("keys"))
                  .select("id", "at", "source", F.when(F.col("source").isNull(), F.col("keys")).alias("keys")).checkpoint())
        lost.append(judged.where(F.col("source").isNotNull()).select("id", "at", "source"))
        rest = judged.where(F.col("source").isNull()).select("id", "at", F.explode("keys").alias("key"))
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, lost)
        lines = rest.join(rest.groupBy("key").agg(F.min("id").alias("first")), "key")


def drop_recurring_lines(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                         documents: int = DOCUMENTS, documents_if_short: int = DOCUMENTS_IF_SHORT) -> DataFrame:
    """``docs`` without the lines whose template recurs, and with ``dropped_lines``.

    A template recurs if that many documents have it; a line goes only for one
    that stays in an earlier document, so no content is lost.  Where that leaves a
    document no long line, its other lines are dropped as well if they are equal
    to lines of the latest document that it lost lines to.  Repeats within one
    document stay, as do blank lines.  A null text stays null, and a row with a
    null id keeps all its lines.  Rows that share an id count as one document.
    """
    require_checkpoint_dir(docs.sparkSession)
    # One row a line, as its parts side by side take far less room than a row for each key.
    lines = (docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
             .where(F.col("id").isNotNull() & (F.trim("line") != ""))
             .select("id", "at", F.xxhash64("line").alias("line"), template_words(F.col("line")).alias("words")))
    parts, short = template_parts(F.col("words"))
    lines = lines.select("id", "at", "line", parts.alias("parts"), short.alias("short")).checkpoint()
    found = _lost_lines(_recurring_templates(lines, documents, documents_if_short).checkpoint())
    recurring = found.groupBy("id").agg(F.collect_set("at").alias("recurring"), F.max("source").alias("source")).checkpoint()
    whole = lines.select("id", "at", "line", F.col("short")[0].alias("short"))
    # A copy lost a line to its original, which is then the latest source, or both lost the same lines and stay equal.
    rest = (whole.join(recurring, "id").where(~F.array_contains("recurring", F.col("at")))
            .groupBy("id", "source").agg(F.collect_list(F.struct("at", "line")).alias("rest"), F.every("short").alias("short"))
            .where("short").select("id", "source", F.inline("rest")))
    copied = rest.join(whole.select(F.col("id").alias("source"), "line"), ["source", "line"], "left_semi")
    dropped = (recurring.select("id", F.explode("recurring").alias("at")).union(copied.select("id", "at"))
               .groupBy("id").agg(F.collect_set("at").alias("gone")))
    gone = F.coalesce(dropped["gone"], F.array().cast("array<int>"))
    kept = F.filter(F.split(docs[text], "\n"), lambda line, at: ~F.array_contains(gone, at))
    return (docs.join(dropped.hint("shuffle_hash"), docs[id_column] == dropped.id, "left")
            .select(*(F.when(F.size(gone) == 0, docs[text]).otherwise(F.array_join(kept, "\n")).alias(c) if c == text
                      else docs[c] for c in docs.columns if c != "dropped_lines"),
                    F.size(gone).alias("dropped_lines")))
