"""Arrow-batched Spark functions over page markup.

Only the ``html`` column crosses into Python; every page is parsed once and
the answers come back as one struct column. The functions are declared
nondeterministic so that the optimizer never copies a call into a filter
below it, which would parse every page twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.functions.long_texts import PIECE_BYTES, decoded_pieces, text_of
from vitrine.functions.page_rules import FACT_FIELDS, PageRules, answer_text, page_facts

_S, _B, _I = T.StringType(), T.BooleanType(), T.IntegerType()

FACTS_TYPE = T.StructType(
    [
        T.StructField("title", _S),
        T.StructField("subtitle", _S),
        T.StructField("details_is_element", T.ArrayType(_B)),
        T.StructField("details_text", T.ArrayType(_S)),
        T.StructField("materials_list", T.ArrayType(_S)),
        T.StructField("materials_para", _S),
        T.StructField("li_sole", T.ArrayType(_S)),
        T.StructField("photos", T.ArrayType(_S)),
        T.StructField("photos_missing_src", _B),
        T.StructField("gallery", T.ArrayType(_S)),
        T.StructField("gallery_missing_src", _B),
        T.StructField("gallery_n", _I),
        T.StructField("links", T.ArrayType(_S)),
        T.StructField("answer", _S),
    ]
)
assert tuple(f.name for f in FACTS_TYPE.fields) == FACT_FIELDS


ARROW_FACTS = to_arrow_type(FACTS_TYPE)

# So many pages' answers, and links of one long page, are held as Python objects at a time.
HELD_PAGES, HELD_LINKS = 500, 10_000
# A longer page goes to Python in parts of this size.
PART_BYTES = 16 << 20


def markup_pieces(page: pa.Buffer | Iterable[pa.Buffer], size: int) -> Iterator[str]:
    """The text of ``page`` in pieces of about ``size`` bytes, each but the first starting with a ``<``."""
    held = ""
    for piece in decoded_pieces(page, size):
        held += piece
        cut = held.rfind("<")
        if cut > 0:
            yield held[:cut]
            held = held[cut:]
    yield held


def _long_page_facts(page: pa.Buffer | Iterable[pa.Buffer], rules: PageRules) -> pa.StructArray:
    """The answers of one long page, whose links are packed while it is parsed."""
    packed, held = [], []

    def add_link(href: str | None) -> None:
        held.append(href)
        if len(held) == HELD_LINKS:
            packed.append(pa.array(held, pa.string()))
            held.clear()

    facts = pa.array([page_facts(markup_pieces(page, PIECE_BYTES), rules, add_link)], ARROW_FACTS)
    links = pa.concat_arrays([*packed, pa.array(held, pa.string())])
    of_page = pa.ListArray.from_arrays(pa.array([0, len(links)], pa.int32()), links).cast(ARROW_FACTS.field("links").type)
    columns = [of_page if field.name == "links" else facts.field(field.name) for field in ARROW_FACTS]
    return pa.StructArray.from_arrays(columns, fields=list(ARROW_FACTS))


def pages_facts(pages: pa.Array, rules: PageRules = PageRules()) -> pa.Array:
    """The answers of many pages, of which only some are held as Python objects at a time."""
    done, rows = [], []
    for k, size in enumerate(pc.binary_length(pages).to_pylist()):
        if size is not None and size > PIECE_BYTES:
            done += [pa.array(rows, ARROW_FACTS), _long_page_facts(text_of(pages, k), rules)]
            rows = []
        else:
            rows.append(page_facts(pages[k].as_py(), rules))
            if len(rows) == HELD_PAGES:
                done.append(pa.array(rows, ARROW_FACTS))
                rows = []
    return pa.concat_arrays([*done, pa.array(rows, ARROW_FACTS)])


def page_facts_col(html: Column | str, rules: PageRules = PageRules()) -> Column:
    """Struct of every page answer (``FACTS_TYPE``) for each page of ``html``.

    A listing grows with its shop, so a long page is neither copied whole into
    a Python string nor are its links all held as Python objects.
    """

    @F.arrow_udf(FACTS_TYPE)
    def facts(pages: pa.Array) -> pa.Array:
        return pages_facts(pages, rules)

    return facts.asNondeterministic()(html)


def _parts_col(size: int) -> Column:
    """The bytes of ``page`` in parts, each with whether more follow; one part for a short page or none."""
    length = F.octet_length("page")
    starts = F.sequence(F.lit(1), length, F.lit(size))

    def part(start: Column) -> Column:
        return F.struct(F.substring("page", start, F.lit(size)).alias("part"), (length - start >= size).alias("more"))

    return F.when(length > size, F.transform(starts, part)).otherwise(F.array(F.struct(F.col("page").alias("part"), F.lit(False).alias("more"))))


def parts_facts(batches: Iterable[pa.RecordBatch], rules: PageRules = PageRules()) -> Iterator[pa.RecordBatch]:
    """``facts`` in place of ``part`` and ``more``, one row a page; the parts of a page follow each other."""
    batches = iter(batches)

    def answered(batch: pa.RecordBatch, facts: pa.Array) -> pa.RecordBatch:
        kept = batch.drop_columns(["part", "more"])
        return pa.RecordBatch.from_arrays([*kept.columns, facts], [*kept.schema.names, "facts"])

    for batch in batches:
        at = 0
        while at < batch.num_rows:
            more = batch["more"].to_pylist()
            end = more.index(True, at) if True in more[at:] else len(more)
            if end > at:
                yield answered(batch[at:end], pages_facts(batch["part"][at:end].view(pa.string()), rules))
            at = end
            if at == len(more):
                break

            def parts() -> Iterator[pa.Buffer]:
                nonlocal batch, at
                while True:
                    follows = batch["more"][at].as_py()
                    yield text_of(batch["part"], at)
                    at += 1
                    if not follows:
                        return
                    while at == batch.num_rows:
                        batch, at = next(batches), 0

            facts = _long_page_facts(parts(), rules)
            yield answered(batch[at - 1 : at], facts)


def _facts_at_last_parts(columns: Iterable[tuple[pa.Array, pa.Array]], rules: PageRules) -> Iterator[pa.Array]:
    """For parts, and whether more follow, the answers of each page at its last part and null at those before."""

    def numbered() -> Iterator[pa.RecordBatch]:
        begin = 0
        for part, more in columns:
            yield pa.RecordBatch.from_arrays([pa.array(range(begin, begin + len(part)), pa.int64()), part, more], ["row", "part", "more"])
            begin += len(part)

    done = 0
    for answered in parts_facts(numbered(), rules):
        # Only a long page leaves rows out, and its answers come alone.
        n_before = answered["row"][0].as_py() - done
        yield pa.concat_arrays([pa.nulls(n_before, ARROW_FACTS), answered["facts"]])
        done += n_before + answered.num_rows


def with_page_facts(pages: DataFrame, rules: PageRules = PageRules()) -> DataFrame:
    """``pages`` with every page answer (``facts``) in place of ``html``.

    A long page goes to Python in parts, so that a worker's memory does not grow
    with its markup. Other columns do not go there.
    """

    @F.arrow_udf(FACTS_TYPE)
    def facts(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return _facts_at_last_parts(columns, rules)

    others = [name for name in pages.columns if name != "html"]
    parts = pages.select(*others, F.col("html").cast("binary").alias("page")).select(*others, F.inline(_parts_col(PART_BYTES)))
    answered = parts.select(*others, "more", facts.asNondeterministic()("part", "more").alias("facts"))
    return answered.where("NOT more").select(*others, "facts")


def answer_text_col(html: Column | str, rules: PageRules = PageRules()) -> Column:
    """Text of the first result element of each page, NULL where there is none."""

    @F.arrow_udf(_S)
    def answers(pages: pa.Array) -> pa.Array:
        return pa.array([answer_text(page.as_py(), rules) for page in pages], pa.string())

    return answers.asNondeterministic()(html)
