"""The extraction pass: one HTML parse per page, one row per selector match.

Input: any DataFrame with an ``html`` column, the profile's ``selectors`` and
``heading_tags``, and optionally ``max_items``; every other column is a page
key copied to each output row. The pass runs as ``mapInArrow`` so pages travel
to Python in Arrow batches and items come back the same way; the page
partitioning is kept, so no shuffle is added.

Output rows carry the page's choice of selector (``chosen_rank``, the first
selector with at least one match, and ``chosen_matches``, its match count), so
per-page summaries need no grouping. A page with no emitted item still yields
one row with NULL ``item_pos``, so pages never vanish from the counts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from campusflow.functions.html_items import ElementIndex, item_fields, match_selector
from campusflow.session import ship_package

ITEM_FIELDS = [
    ("selector_rank", T.IntegerType()),
    ("item_pos", T.IntegerType()),
    ("chosen_rank", T.IntegerType()),
    ("chosen_matches", T.IntegerType()),
    ("tag", T.StringType()),
    ("item_text", T.StringType()),
    ("own_href", T.StringType()),
    ("anchor_present", T.BooleanType()),
    ("anchor_text", T.StringType()),
    ("anchor_href", T.StringType()),
    ("heading_text", T.StringType()),
    ("first_a_present", T.BooleanType()),
    ("first_a_href", T.StringType()),
]

_ARROW_ITEM = [
    pa.field("selector_rank", pa.int32()),
    pa.field("item_pos", pa.int32()),
    pa.field("chosen_rank", pa.int32()),
    pa.field("chosen_matches", pa.int32()),
    pa.field("tag", pa.string()),
    pa.field("item_text", pa.string()),
    pa.field("own_href", pa.string()),
    pa.field("anchor_present", pa.bool_()),
    pa.field("anchor_text", pa.string()),
    pa.field("anchor_href", pa.string()),
    pa.field("heading_text", pa.string()),
    pa.field("first_a_present", pa.bool_()),
    pa.field("first_a_href", pa.string()),
]

_PROFILE_COLUMNS = ("html", "selectors", "heading_tags", "max_items")


def _page_rows(html, selectors, heading_tags, max_items, chosen_only):
    """Yield the item tuples of one page (without its key).

    The whole text of a matched element is only kept when every selector's
    matches are emitted; the chosen items need just their title and link.
    """
    doc = ElementIndex(html or "")
    heads = frozenset(h.lower() for h in (heading_tags or []) if h is not None)
    matches = [match_selector(doc, s) if s is not None else [] for s in (selectors or [])]
    chosen = next((r for r, m in enumerate(matches) if m), None)
    chosen_n = len(matches[chosen]) if chosen is not None else 0
    emitted = False
    for rank, hits in enumerate(matches):
        if chosen_only and rank != chosen:
            continue
        for pos, i in enumerate(hits):
            if chosen_only and max_items is not None and pos >= max_items:
                break
            emitted = True
            fields = item_fields(doc, i, heads, with_text=not chosen_only)
            yield (rank, pos, chosen, chosen_n) + fields
    if not emitted:
        yield (None, None, chosen, chosen_n) + (None,) * 9


def extract_items(pages: DataFrame, chosen_only: bool = True) -> DataFrame:
    """Run every selector of each page's profile over its HTML.

    With ``chosen_only`` only the chosen selector's items are emitted, capped at
    ``max_items`` when that column is present (NULL keeps all); otherwise every
    match of every selector is emitted, uncapped.
    """
    ship_package(pages.sparkSession)
    key_fields = [f for f in pages.schema.fields if f.name not in _PROFILE_COLUMNS]
    has_cap = "max_items" in pages.columns
    out_schema = T.StructType(
        key_fields + [T.StructField(n, t, True) for n, t in ITEM_FIELDS]
    )
    key_names = [f.name for f in key_fields]

    def run(batches):
        for batch in batches:
            htmls = batch.column("html").to_pylist()
            sels = batch.column("selectors").to_pylist()
            heads = batch.column("heading_tags").to_pylist()
            caps = batch.column("max_items").to_pylist() if has_cap else [None] * len(htmls)
            take: list[int] = []
            cols: list[list] = [[] for _ in _ARROW_ITEM]
            for row in range(len(htmls)):
                for values in _page_rows(htmls[row], sels[row], heads[row],
                                         caps[row], chosen_only):
                    take.append(row)
                    for c, v in zip(cols, values):
                        c.append(v)
            idx = pa.array(take, type=pa.int64())
            arrays = [batch.column(n).take(idx) for n in key_names]
            arrays += [pa.array(c, type=f.type) for c, f in zip(cols, _ARROW_ITEM)]
            names = key_names + [f.name for f in _ARROW_ITEM]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return pages.mapInArrow(run, out_schema)
