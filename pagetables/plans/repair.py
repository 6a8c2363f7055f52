"""Reading info pages again after the site changed their layout.

The crawl day before shows where each field now stands.  Every short text on the new pages is
compared with what was known of the same doctor, and with the words that stood beside the field
on the old pages; the place that agrees best over all pages wins.  A place is an XPath.  It names
an element by its classes and number, by the words beside it, or by the words around a number
in its own text, whichever fits.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import trim_ws
from pagetables.operators.markup import tidy_html, with_fields
from pagetables.plans import daily

# Executors need no installed copy of the package (as in the markup step).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_SUPPORT = 0.5
LABEL_SUPPORT = 0.6  # what a known label beside a text adds where the values say nothing
LEAST_AGREEMENT = 0.2
LABEL_SHARE = 0.8  # pages on which a label must stand beside its field
MOST_TEXT = 200  # a field's text or label is shorter
_PAGES_AT_ONCE = 100  # a page gives many times its own size in places
FIELDS = list(daily.INFO_FIELDS)
PLACES = "field string, path string, support double"


def text_places(xml: str) -> list[tuple[str, str | None, str]]:
    """Each way to address an element with text of its own (path, label used, text); first matches only."""
    nodes: list[str] = []  # the page's texts in order
    found = []  # element with text, its class path with number, and the numbers of the texts before and after it
    numbers: dict[str, int] = {}

    def visit(element: ElementTree.Element, path: str) -> None:
        kind = element.get("class")
        path += f"/{element.tag}[@class='{kind}']" if kind and "'" not in kind else f"/{element.tag}"
        numbers[path] = numbers.get(path, 0) + 1
        place, before, own = f"({path})[{numbers[path]}]", len(nodes) - 1, False
        for text, child in [(element.text, None), *((c.tail, c) for c in element)]:
            if child is not None:
                visit(child, path)
            if text and text.strip():
                nodes.append(" ".join(text.split()))
                own = True
        if own:
            found.append((element, place, before, len(nodes)))

    visit(ElementTree.fromstring(xml), "")
    places: dict[str, tuple[str | None, str]] = {}
    for element, place, before, after in sorted(found, key=lambda x: x[2]):
        text = "".join(element.itertext())
        if len(text) > MOST_TEXT:
            continue
        places.setdefault(place, (None, text))
        for axis, at in (("preceding", before), ("following", after)):
            if 0 <= at < len(nodes) and len(nodes[at]) <= MOST_TEXT and "'" not in nodes[at]:
                beside = f"normalize-space({axis}::text()[normalize-space()][1])='{nodes[at]}'"
                places.setdefault(f"(//{element.tag}[{beside}])[1]", (nodes[at], text))
        words = re.sub("[0-9]", "", text)
        if words != text and words.strip() and "'" not in words:
            places.setdefault(f"(//{element.tag}[translate(.,'0123456789','')='{words}'])[1]", (words, text))
    return [(path, label, text) for path, (label, text) in places.items()]


def _texts_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pages (xml, then any columns): a row for each text, with path, label, text and the page's other columns."""
    for batch in batches:
        for at in range(0, batch.num_rows, _PAGES_AT_ONCE):
            pages = batch.slice(at, _PAGES_AT_ONCE)
            found = [(row, *place) for row, xml in enumerate(pages.column(0).to_pylist()) if xml for place in text_places(xml)]
            rows, *texts = zip(*found) if found else ((), (), (), ())
            others = [column.take(pa.array(rows, pa.int32())) for column in pages.columns[1:]]
            yield pa.RecordBatch.from_arrays([*[pa.array(t, pa.string()) for t in texts], *others], ["path", "label", "text", *batch.schema.names[1:]])


def _agreement(now: Column, before: Column, is_text: bool) -> Column:
    """1 for equal values, less the further a number moved, 0 where nothing was read."""
    if is_text:
        return F.when(now == before, 1.0)
    return 1 / (1 + 4 * F.abs(F.ln((1 + F.abs(now)) / (1 + F.abs(before)))))


def _texts_beside_values(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Every text of ``pages`` (path, label) with, for each field, how well it agrees with the ``known`` value."""
    types = dict(known.dtypes)
    values = known.select("url", *[F.col(f).alias(f"_{f}") for f in FIELDS])
    # Pages meet the values before their texts are taken apart, and without a broadcast, which would bring
    # all pages or texts to the driver: pages pack so well that Spark takes them for a small table.
    both = pages.join(values.hint("shuffle_hash"), "url").select("xml", *[f"_{f}" for f in FIELDS])
    texts = both.mapInArrow(_texts_of_pages, "path string, label string, text string, " + ", ".join(f"_{f} {types[f]}" for f in FIELDS))
    texts = texts.withColumn("text", trim_ws("text"))
    read = daily.info_values({name: F.col("text") for name in daily.INFO_PATHS})
    return texts.select("path", "label", *[_agreement(read[f], F.col(f"_{f}"), types[f] == "string").alias(f) for f in FIELDS])


def _by_field(df: DataFrame, *keep: str) -> DataFrame:
    """One row for each field and row of ``df``, with the field's number as ``score``."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias("score")) for f in FIELDS])
    return df.select(*keep, F.explode(pairs).alias("_s")).select(*keep, "_s.field", "_s.score")


def find_places(pages: DataFrame, old_pages: DataFrame, known: DataFrame) -> DataFrame:
    """Each field's new place: ``field``, ``path`` and ``support`` (0 to 1).

    ``pages`` and ``old_pages`` hold url and xml (tidy markup), the old ones of the day whose info
    fields ``known`` holds.  A field that no place supports well enough has a null path.
    """
    counts = _by_field(pages.select("url").join(known, "url").agg(*[F.count(f).alias(f) for f in FIELDS])).withColumnRenamed("score", "n")
    old_counts = _by_field(known.agg(*[F.count(f).alias(f) for f in FIELDS])).withColumnRenamed("score", "n")
    beside = _texts_beside_values(old_pages, known).where("label is not null").groupBy("label").agg(
        *[F.count_if(F.col(f) == 1).alias(f) for f in FIELDS])
    labels = _by_field(beside, "label").join(old_counts, "field").where(F.col("score") >= LABEL_SHARE * F.greatest("n", F.lit(1))).select(
        "field", "label", F.lit(LABEL_SUPPORT).alias("known_label"))
    agreed = _texts_beside_values(pages, known).groupBy("path", "label").agg(*[F.sum(f).alias(f) for f in FIELDS])
    values = F.col("score") / F.greatest("n", F.lit(1))
    # The better the values agree, the less a label has to say; where they don't agree at all, it is another field's.
    label = F.when(values >= LEAST_AGREEMENT, F.col("known_label"))
    support = values + F.coalesce(label, F.lit(0.0)) * F.pow(1 - values, F.lit(2))
    best = _by_field(agreed, "path", "label").join(counts, "field").join(labels, ["field", "label"], "left").groupBy("field").agg(
        F.max(F.struct(support.alias("support"), F.negative(F.length("path")).alias("shorter"), "path")).alias("best"))
    found = counts.select("field").join(best, "field", "left").select("field", "best.path", F.coalesce("best.support", F.lit(0.0)).alias("support"))
    return found.withColumn("path", F.when(F.col("support") >= LEAST_SUPPORT, F.col("path")))


def read_places(pages: DataFrame, places: DataFrame) -> DataFrame:
    """The info fields of ``pages`` (url, xml, time, crawl_date) from their new places; null where none is known."""
    paths = {r.field: r.path for r in places.where(F.col("path").isNotNull()).collect()}  # ten rows at most
    parsed, texts = with_fields(pages, "xml", paths)
    missing = F.lit(None).cast("string")
    values = daily.info_values({raw: trim_ws(texts.get(field, missing)) for field, raw in daily.INFO_FIELDS.items()})
    return parsed.select("url", *[v.alias(name) for name, v in values.items()], "time", "crawl_date")


def repair_layout(pages: DataFrame, old_pages: DataFrame, known: DataFrame, path: str) -> DataFrame:
    """Info rows of redesigned ``pages`` (url, text, time, crawl_date), learned from the day before.

    ``old_pages`` (url, text) are that day's pages and ``known`` its info rows with their url.  Each
    field's new place is stored at ``path``; fields that were not found stand there without one.
    """
    spark = pages.sparkSession
    pages = pages.select("url", tidy_html("text").alias("xml"), "time", "crawl_date")
    find_places(pages, old_pages.select("url", tidy_html("text").alias("xml")), known).write.mode("overwrite").parquet(path)
    return read_places(pages, spark.read.schema(PLACES).parquet(path))
