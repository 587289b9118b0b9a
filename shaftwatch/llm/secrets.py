"""Secrets in a corpus, told apart by who owns the documents that hold them.

A credential that many owners publish is an example from some manual; one that
a single owner has is probably live.  Text alone can't tell them apart, so each
candidate's hash is counted over distinct repositories and owners of the whole
corpus.  All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shaftwatch.llm.tables import given_id, one_row_per_id, shielded

#: Kind, pattern, the group that holds the secret, and the secret's least length.
KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Any other long token that its owner alone has.  It must look random: at three places at least a letter and a
#: digit meet, which words, dates and paths hardly reach.  What a slash goes before or after is part of a path.
OWNED = ("owned", r"(?<![A-Za-z0-9+/_-])(?=(?:(?:(?![A-Za-z][0-9]|[0-9][A-Za-z])[A-Za-z0-9+_-])*+[A-Za-z0-9]{2}){3})"
                  r"[A-Za-z0-9+_-]{20,}+(?!/)", 0, 20)
HEX = 2
PLACEHOLDER = "[secret]"

_SPAN = "struct<start:int,kind:int,end:int,size:int,number:boolean,hash:string>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern with their places, counted in code points.

    The pieces between the matches and the matches themselves alternate, so
    adding up their lengths gives every start and end.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["0"])
        end = start + F.coalesce(F.length(part["1"]), F.lit(0))
        secret = part["2"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.length(secret).alias("size"), (~secret.rlike("[^0-9]")).alias("number"),
                        F.sha2(secret, 256).alias("hash"))
        return F.struct(end.alias("at"), F.when(F.length(secret) >= least, F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    nothing = F.array().cast(f"array<{_SPAN}>")
    return F.when(text.rlike(pattern), F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add, lambda s: s["found"])).otherwise(nothing)


def find_secrets(docs: DataFrame, owner: Column | None = None, repository: Column | None = None,
                 widely: int = 3) -> DataFrame:
    """doc_id and ``secrets`` of every row of ``docs`` (doc_id, text, source).

    secrets: by place, each with kind, start, end (code points, end exclusive),
    size of the secret at the span's end, owners and repositories that hold it,
    and live (fewer than ``widely`` owners, and no bare number).  By default ``source`` names the
    repository, and what stands before its first slash the owner.  Rows without
    an owner count as one owner.  A null text has no secrets; repeated rows
    stay, and count once for their repository.
    """
    text = F.coalesce("text", F.lit(""))
    repository = F.col("source") if repository is None else repository
    owner = F.substring_index(repository, "/", 1) if owner is None else owner
    base = F.concat(*[_spans(text, i, *kind[1:]) for i, kind in enumerate(KINDS)])
    rows = (docs.select("doc_id", "text", F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"))
            .select("doc_id", "owner", "repository", base.alias("base"),
                    _spans(text, len(KINDS), *OWNED[1:]).alias("other"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    free = F.filter("other", lambda o: ~F.exists("base", lambda b: (b.start < o.end) & (o.start < b.end)))
    spans = (rows.where("size(base) + size(other) > 0")
             .select("row", "owner", "repository", F.explode(F.concat("base", free)).alias("span")))
    held = (spans.groupBy("span.hash", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    names = F.array(*[F.lit(k[0]) for k in [*KINDS, OWNED]])
    judged = (spans.select("row", "span.*").join(held, "hash")
              .where((F.col("kind") < len(KINDS)) | (F.col("owners") == 1))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "start", "kind", "end", "size", "number", "owners", "repositories"))).alias("found")))
    secrets = F.transform("found", lambda s: F.struct(
        F.get(names, s.kind).alias("kind"), s.start.alias("start"), s.end.alias("end"), s["size"].alias("size"),
        s.owners.alias("owners"), s.repositories.alias("repositories"),
        ((s.owners < widely) & ~(s.number & (s.kind == HEX))).alias("live")))
    return (rows.select("doc_id", "row").join(judged, "row", "left")
            .select("doc_id", F.coalesce(secrets, F.array()).alias("secrets")))


def hide_live_secrets(docs: DataFrame, widely: int = 3) -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by a placeholder.

    Widely copied examples stay, and so do the names of what a secret was
    assigned to.  Columns pass through; rows that share a doc_id become one.
    """
    docs, named_back = shielded(one_row_per_id(docs), "_live")
    live = (find_secrets(docs, widely=widely)
            .select("doc_id", F.filter("secrets", lambda s: s.live).alias("_live")).where("size(_live) > 0"))

    def hide(state: Column, span: Column) -> Column:
        """Copy up to the secret; one that overlaps the last is already gone."""
        start = span.end - span["size"]
        return F.struct(
            F.greatest(state["at"], span.end).alias("at"),
            F.when(start < state["at"], state["text"]).otherwise(F.concat(
                state["text"], F.substring("text", state["at"] + 1, start - state["at"]), F.lit(PLACEHOLDER)))
            .alias("text"))

    by_secret = F.array_sort("_live", lambda a, b: (a.end - a["size"]) - (b.end - b["size"]))
    hidden = F.aggregate(
        by_secret, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), hide,
        lambda s: F.concat(s["text"], F.substring("text", s["at"] + 1, F.length("text"))))
    hidden = F.when(F.col("_live").isNull(), F.col("text")).otherwise(hidden)
    return named_back(docs.join(live.hint("shuffle_hash"), "doc_id", "left").withColumn("text", hidden)
                      .select(*[f"`{c}`" for c in docs.columns])).withColumn("doc_id", given_id())
