"""Main text extraction from web pages by labelling leaf blocks with a conditional random field.

A block's features cover its ancestors' tags and roles, its text, and its position relative to the
previous block and to the main container (the element with the most non-link text on the page).
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.functions.columns import all_not_null
from marketweave.llm.crf import CRFModel, fit_crf
from marketweave.llm.html_blocks import HEADING_TAGS, Block, Element, parse_leaf_blocks
from marketweave.llm.sampling import sample_rows
from marketweave.llm.tasks import map_batches, apply_text_udf, share
from marketweave.sources.scratch import materialize

_CONTENT_ROLE = "role:content"
# Layout roles can also match a page-wide wrapper's name; the other roles only mark boilerplate.
_LAYOUT_ROLES = {
    "role:sidebar",
    "role:menu",
    "role:advert",
    "role:notice",
    "role:comments",
}
_BOILERPLATE_ROLES = _LAYOUT_ROLES | {"role:footer", "role:links"}
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights reserved|comments?|cookies?|log in|newsletter|privacy policy"
    r"|read more|related|reply|share|sign (?:in|up)|sponsored|subscribe)\b",
    re.IGNORECASE,
)
_MAX_BOILERPLATE_CHARS = 300
_MAX_TRAINING_CHAIN_LENGTH = 200
_MIN_REPEATS = 3


def extract_block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return the feature names for each block of a page."""
    blocks = _drop_wrapper_roles(blocks)
    return [
        local + context
        for local, context in zip(
            map(_extract_local_features, blocks), _extract_context_features(blocks)
        )
    ]


def _extract_local_features(block: Block) -> list[str]:
    """Return the features derived from a block's text and ancestor elements."""
    element = block.element
    text = block.text
    tag = block.element.holder.tag
    link_density_bin = min(4, -(-4 * block.link_chars // len(text)))
    is_short = len(text) < _MAX_BOILERPLATE_CHARS
    flags = {
        "sentence": text[-1] in ".!?。",
        "copyright": is_short and "©" in text,
        "stock phrase": is_short and _BOILERPLATE_PATTERN.search(text),
        "mostly links": link_density_bin == 4,
        "furniture": _is_boilerplate(element),
        f"{_block_type(block)}:content header": element.role == "header"
        and _CONTENT_ROLE in element.ancestry,
    }
    return [
        f"tag:{tag}",
        f"nearest:{element.role}",
        f"{_block_type(block)}:links:{link_density_bin}",
        f"length:{min(len(text).bit_length() // 2, 5)}",
        *(
            f"in:{name}"
            for name in element.ancestry
            if name not in ("html", "body", "div", tag)
        ),
        *(name for name, is_set in flags.items() if is_set),
    ]


def _extract_context_features(blocks: Sequence[Block]) -> Iterator[list[str]]:
    """Yield each block's features relative to the main container, siblings and previous block."""
    main_container = _find_main_container(blocks)
    landmarks = (
        main_container.ancestry & {"article", "main", _CONTENT_ROLE}
        if main_container
        else set()
    )
    main_indices = [
        index
        for index, block in enumerate(blocks)
        if _is_within_container(block.element, main_container)
    ]
    content_blocks = [block for block in blocks if not _is_boilerplate(block.element)]
    title_containers = {
        block.element.container for block in content_blocks if _is_title(block)
    }
    sibling_counts, char_counts = Counter(), Counter()
    for block in content_blocks:
        sibling_counts[block.element.container] += 1
        char_counts[block.element.container] += _count_non_link_chars(block)
    total_chars = char_counts.total() + 1
    previous = None
    for index, block in enumerate(blocks):
        element, container, position = (
            block.element,
            block.element.container,
            _relative_position(index, main_indices),
        )
        yield [
            f"{'furniture' if _is_boilerplate(element) else 'plain'}:{position}",
            f"{_block_type(block)}:{position}",
            f"{'titled' if title_containers else 'untitled'} page:{position}",
            f"siblings:{min(sibling_counts[container].bit_length(), 3)}",
            f"quarters of prose:{4 * char_counts[container] // total_chars}",
            "beside title" if container in title_containers else "apart from title",
            (
                "same container"
                if previous and container is previous.container
                else "moved"
            ),
            "same role" if previous and element.role == previous.role else "new role",
            *(f"outside:{name}" for name in landmarks - element.ancestry),
            *(["all there is"] if len(main_indices) == len(blocks) else []),
            *(
                [f"page ends:{position}"]
                if container is blocks[-1].element.container
                else []
            ),
        ]
        previous = element


def _block_type(block: Block) -> str:
    return "heading" if block.element.holder.tag in HEADING_TAGS else "text"


def _drop_wrapper_roles(blocks: Sequence[Block]) -> Sequence[Block]:
    """Drop layout roles that cover the title and most non-link text, e.g. from ``sidebar-left``."""
    titles = (block.element for block in blocks if _is_title(block))
    candidate_roles = {
        name for title in titles for name in title.ancestry & _LAYOUT_ROLES
    }
    wrapper_roles = {
        name
        for name in candidate_roles
        if sum(
            (
                _count_non_link_chars(b)
                if name in b.element.ancestry
                else -_count_non_link_chars(b)
            )
            for b in blocks
        )
        > 0
    }
    if not wrapper_roles:
        return blocks
    # Clear a role only if it comes from the same element as the title's; nested roles are kept.
    title_role_sources = {
        block.element.marked_by for block in blocks if _is_title(block)
    }

    def strip_roles(element: Element) -> Element:
        if f"role:{element.role}" not in wrapper_roles:
            return replace(element, ancestry=element.ancestry - wrapper_roles)
        if element.marked_by in title_role_sources:
            return replace(
                element, ancestry=element.ancestry - wrapper_roles, role="none"
            )
        return element

    return [replace(block, element=strip_roles(block.element)) for block in blocks]


def _is_title(block: Block) -> bool:
    return block.element.holder.tag == "h1" and not block.link_chars


def _count_non_link_chars(block: Block) -> int:
    return len(block.text) - block.link_chars


def _is_boilerplate(element: Element) -> bool:
    """Return whether the element's roles suggest site boilerplate rather than article content."""
    # An article can have its own header, and a form can wrap an entire page.
    is_site_header = (
        "role:header" in element.ancestry and _CONTENT_ROLE not in element.ancestry
    )
    return (
        is_site_header
        or element.role == "form"
        or not element.ancestry.isdisjoint(_BOILERPLATE_ROLES)
    )


def _find_main_container(blocks: Sequence[Block]) -> Element | None:
    """Return the container with the most non-link text, favouring content markup and titles."""
    scores, title_container = Counter(), None
    for block in blocks:
        element = block.element
        weight = 1e-6 if _is_boilerplate(element) else 1
        weight *= 10 ** len(element.ancestry & {"article", _CONTENT_ROLE})
        scores[element.container] += weight * _count_non_link_chars(block)
        if _is_title(block):
            title_container = element.container
    return max(
        scores,
        key=lambda container: scores[container]
        * (10 if container is title_container else 1),
        default=None,
    )


def _is_within_container(
    element: Element, container: Element | None, max_depth: int = 4
) -> bool:
    for _ in range(max_depth):
        if (element := element.container) is container:
            return True
    return False


def _relative_position(index: int, main_indices: Sequence[int]) -> str:
    if index < main_indices[0]:
        return "just before core" if index >= main_indices[0] - 2 else "before core"
    return "in core" if index <= main_indices[-1] else "after core"


def _labels(blocks: Sequence[Block], reference_text: str) -> list[bool]:
    """Label each block by whether it is part of ``reference_text``.

    Among blocks with identical text, prefer non-boilerplate blocks, then those with less link text.
    """
    remaining_counts = Counter(
        " ".join(block.split()) for block in reference_text.split("\n\n")
    )
    labels = [False] * len(blocks)
    for index, block in sorted(
        enumerate(blocks),
        key=lambda pair: (_is_boilerplate(pair[1].element), pair[1].link_chars),
    ):
        labels[index] = remaining_counts[block.text] > 0
        remaining_counts[block.text] -= 1
    return labels


def label_pages(pages: DataFrame, max_pages: int = 2_000) -> DataFrame:
    """Sample ``max_pages`` pages; return ``html`` and ``main_text`` for those with semantic markup.

    The main text is the content of ``article``, falling back to ``main``, minus boilerplate: blocks
    with a boilerplate role, or repeated in most (and at least three) of a host's sampled articles.
    Pages with multiple articles are skipped because the markup does not identify the main one.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_texts = [
                _extract_marked_texts(parse_leaf_blocks(html))
                for html in batch["html"].to_pylist()
            ]
            yield batch.append_column(
                "blocks", pa.array(block_texts, pa.list_(pa.string()))
            )

    sampled_ids = sample_rows(pages.select("page_id"), "page_id", max_pages)
    sample = pages.join(F.broadcast(sampled_ids), "page_id", "left_semi").filter(
        all_not_null("html")
    )
    host = F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host")
    sample = sample.select(host, F.make_valid_utf8("html").alias("html"))
    parsed = map_batches(
        sample, parse_batches, "host string, html string, blocks array<string>"
    )
    marked_pages = materialize(parsed.filter(F.size("blocks") > 0), "marked-pages")
    articles = (
        marked_pages.filter(all_not_null("host")).select("host", "blocks").distinct()
    )
    article_counts = articles.groupBy("host").agg(F.count("*").alias("articles"))
    blocks = articles.select(
        "host", F.explode(F.array_distinct("blocks")).alias("text")
    )
    block_counts = blocks.groupBy("host", "text").count().join(article_counts, "host")
    repeated_blocks = block_counts.filter(
        f"count >= {_MIN_REPEATS} AND 2 * count > articles"
    )
    boilerplate = repeated_blocks.groupBy("host").agg(
        F.collect_set("text").alias("furniture")
    )
    content_blocks = F.filter(
        "blocks", lambda text: ~F.array_contains("furniture", text).eqNullSafe(True)
    )
    labelled = marked_pages.join(boilerplate, "host", "left").withColumn(
        "own", content_blocks
    )
    # Skip articles that are mostly repeated text: they are near-duplicates, not boilerplate.
    total_chars, content_chars = (
        F.length(F.array_join(name, "")) for name in ("blocks", "own")
    )
    text = F.array_join("own", "\n\n").alias("main_text")
    return labelled.filter(2 * content_chars > total_chars).select("html", text)


def _extract_marked_texts(blocks: Sequence[Block]) -> list[str]:
    content_blocks = [
        block
        for block in _drop_wrapper_roles(blocks)
        if not _is_boilerplate(block.element)
    ]
    for tag in ("article", "main"):
        if tagged_blocks := [
            block for block in content_blocks if tag in block.element.ancestry
        ]:
            has_single_root = (
                len(
                    {
                        _find_outermost_ancestor(block.element, tag)
                        for block in tagged_blocks
                    }
                )
                == 1
            )
            return [block.text for block in tagged_blocks] if has_single_root else []
    return []


def _find_outermost_ancestor(element: Element, tag: str) -> Element:
    """Return the outermost ``tag`` element enclosing ``element``, which must be inside one."""
    while tag in element.container.ancestry and element.container is not element:
        element = element.container
    return element.holder


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 1_000) -> CRFModel:
    """Train a CRF on a sample of ``max_pages`` rows of ``html`` and ground-truth ``main_text``.

    Blocks in the main text are separated by blank lines. Rows with nulls are skipped. Executors
    parse the pages into chains of up to 200 blocks, and at most ``max_pages`` chains are used.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains = []
            for page in batch.to_pylist():
                blocks = parse_leaf_blocks(page["html"])
                features = extract_block_features(blocks)
                labels = _labels(blocks, page["main_text"])
                for start in range(0, len(blocks), _MAX_TRAINING_CHAIN_LENGTH):
                    chunk = slice(start, start + _MAX_TRAINING_CHAIN_LENGTH)
                    chains.append(
                        {"features": features[chunk], "labels": labels[chunk]}
                    )
            if chains:
                yield pa.RecordBatch.from_pylist(chains)

    valid_pages = labelled_pages.select("html", "main_text").filter(
        all_not_null("html", "main_text")
    )
    sampled_pages = sample_rows(valid_pages, "html", max_pages)
    chains = map_batches(
        sampled_pages,
        featurize_batches,
        "features array<array<string>>, labels array<boolean>",
    )
    training_data = chains.limit(max_pages).toArrow().to_pydict()
    return fit_crf(training_data["features"], training_data["labels"])


def main_text(html: str, model: CRFModel) -> str:
    """Return the blocks that the model labels as main text, separated by blank lines."""
    blocks = parse_leaf_blocks(html)
    labels = model.decode(extract_block_features(blocks)) if blocks else []
    return "\n\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def extract_main_text(pages: DataFrame, model: CRFModel) -> DataFrame:
    """Add the main ``text`` of each page's full ``html`` and its length ``n_chars`` in code points.

    The text is empty if the HTML is null or has no main text, or if the model is untrained.
    It depends only on the HTML, however long or malformed, so duplicate rows get the same text.
    """
    spark = pages.sparkSession
    broadcast_model = share(spark, model)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        decoded = (
            html.decode(errors="replace")
            for html in html_batch.cast(pa.binary()).tolist()
        )
        return pa.array(
            [main_text(html, broadcast_model.value) for html in decoded], pa.string()
        )

    extracted = pages.withColumn(
        "text", apply_text_udf(spark, extract_batch, "string", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
