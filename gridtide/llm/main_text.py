"""Main text extraction from web pages using a recurrent block labeller.

A bidirectional LSTM reads a page's leaf blocks, each as a tag-path vector and a hashed-word vector,
and labels every block using the whole page as context (Leonhardt et al., "Boilerplate Removal using
a Neural Sequence Labeling Model", 2020).

Training is weakly supervised: labels come from semantic markup in the crawl, not manual annotation.
Training pages are augmented by changing tags, inserting menus, adverts and comments, and stripping
the semantic markup, so that the model also learns to rely on words and context.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from gridtide.llm.batches import map_texts
from gridtide.llm.corpus import bounded_sample
from gridtide.llm.html_blocks import PATH_BITS, Block, path_mask, extract_leaf_blocks
from gridtide.llm.lstm import Batch, BiLstm
from gridtide.llm.words import hash_words

_WORD_BUCKETS = 64
_N_SHAPE_FEATURES = 5
_N_INPUTS = 2 * len(PATH_BITS) + _WORD_BUCKETS + _N_SHAPE_FEATURES

_BLOCK_FEATURES_DTYPE = np.dtype(
    [
        ("path", "<i8"),
        ("leaf", "<i8"),
        ("words", "<f4", _WORD_BUCKETS),
        ("shape", "<f4", _N_SHAPE_FEATURES),
        ("label", "i1"),
    ]
)
_MAIN, _OTHER, _UNKNOWN = 1, 0, -1

# Markup that encloses main content, and markup that encloses boilerplate.
_CONTENT_MASK = path_mask("article main .content")
_BOILERPLATE_NAMES = (
    "nav menu aside header footer form button label dialog "
    ".menu .header .footer .sidebar .notice .advert .comments"
)
_BOILERPLATE_MASK = path_mask(_BOILERPLATE_NAMES)
_HEADERS = path_mask("header .header")
_HEADINGS = path_mask("h1 h2 h3 h4 h5 h6")

# Typical tag paths for article containers, boilerplate, page wrappers and text blocks.
_CONTAINER_PATHS = [
    path_mask(x)
    for x in ("article", "main", ".content", "main article", "article .content")
]
_BOILERPLATE_PATHS = [path_mask(x) for x in _BOILERPLATE_NAMES.split()]
_WRAPPER_PATHS = [path_mask(x) for x in ("", "", "div", "div section", "table tr td")]
_TEXT_TAGS = (
    "p,div,h1,h2,h3,h4,pre,ul li,ol li,blockquote,blockquote p,table tr td,dl dd"
)
_TEXT_PATHS = [
    (path_mask(path), path_mask(path.split()[-1])) for path in _TEXT_TAGS.split(",")
]

_PAGES_PER_STEP = 32


def train_labeller(
    pages: DataFrame, max_pages: int = 1000, max_blocks: int = 48, n_steps: int = 400
) -> BiLstm:
    """Train the labeller on up to ``max_pages`` pages, using up to ``max_blocks`` blocks per page.

    ``pages`` must have ``page_id`` and ``html`` columns. Training is deterministic.
    """

    def serialize_features(htmls: list[bytes]) -> Iterator[tuple[bytes]]:
        for blocks in _parse_pages(htmls):
            features = _extract_block_features(blocks)
            features["label"] = labels_from_markup(blocks)
            positions = np.linspace(0, len(blocks) - 1, min(len(blocks), max_blocks))
            yield (features[positions.round().astype(int)].tobytes(),)

    sample = bounded_sample(pages.select("page_id", "html"), "page_id", max_pages)
    serialized = map_texts(
        sample, serialize_features, "blocks binary", keep=[], text="html"
    ).collect()
    examples = [
        np.frombuffer(raw, _BLOCK_FEATURES_DTYPE)
        for (raw,) in sorted(serialized)
        if raw
    ]
    labeller = BiLstm(_N_INPUTS)
    labeller.fit(_training_batches(examples, n_steps if examples else 0))
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return each page's ``keep`` columns and its newline-joined main content blocks as ``text``.

    Null, empty and boilerplate-only pages yield an empty string. Long and malformed pages are
    parsed in full, and blocks with a logit of exactly 0 are excluded. Every row gets a result, even
    with a null or duplicate id, and other columns are ignored. Empty input returns no rows.
    """

    def extract(htmls: list[bytes]) -> Iterator[tuple[str]]:
        parsed = _parse_pages(htmls)
        features = _extract_block_features(
            [block for blocks in parsed for block in blocks]
        )
        logits = labeller.logits(
            _vectors(features), np.array([len(blocks) for blocks in parsed])
        )
        is_main = iter((logits > 0).tolist())
        for blocks in parsed:
            yield ("\n".join([block.text for block in blocks if next(is_main)]),)

    return map_texts(pages, extract, "text string", keep=keep, text="html")


def labels_from_markup(blocks: list[Block]) -> list[int]:
    """Derive a training label for each block of a page: 1 for main text, 0 for other, -1 if unknown.

    The article is located by semantic markup, falling back to the element with the most prose.
    """

    def is_boilerplate(block: Block) -> bool:
        is_headline = block.path & _CONTENT_MASK and block.leaf & _HEADINGS
        return bool(block.path & _BOILERPLATE_MASK & ~(_HEADERS if is_headline else 0))

    candidates = {
        row: block for row, block in enumerate(blocks) if not is_boilerplate(block)
    }
    masks = (path_mask(name) for name in ("article", "main", ".content"))
    tagged_rows = next(
        filter(None, ({r for r, b in candidates.items() if b.path & m} for m in masks)),
        None,
    )
    article_rows = tagged_rows or _find_densest_range(candidates)

    def label_block(row: int, block: Block) -> int:
        if row in candidates and row in article_rows:
            return _UNKNOWN if block.link_share > 0.8 else _MAIN
        is_prose = block.link_share < 0.5 and (
            len(block.text) >= 200 or block.leaf & path_mask("h1")
        )
        return (
            _UNKNOWN if row in candidates and not tagged_rows and is_prose else _OTHER
        )

    return [label_block(row, block) for row, block in enumerate(blocks)]


def _find_densest_range(blocks: dict[int, Block]) -> range:
    """Return the row range of the element with the most non-link text, including its children."""
    scores = Counter()
    for block in blocks.values():
        non_link_chars = len(block.text) * (1 - block.link_share)
        is_container = block.leaf & path_mask("div td section")
        scores[block.element] += non_link_chars if is_container else 0
        scores[block.parent] += non_link_chars * (0.6 if is_container else 1)
    best = max(+scores, key=scores.get, default=None)
    rows = [
        row for row, block in blocks.items() if best in (block.element, block.parent)
    ]
    return range(rows[0], rows[-1] + 1) if rows else range(0)


def _parse_pages(htmls: list[bytes]) -> list[list[Block]]:
    return [
        extract_leaf_blocks(html.decode("utf-8-sig", errors="replace"))
        for html in htmls
    ]


def _extract_block_features(blocks: list[Block]) -> np.ndarray:
    """Extract the tag-path, hashed-word and shape features of each block."""
    features = np.zeros(len(blocks), _BLOCK_FEATURES_DTYPE)
    if not blocks:
        return features
    texts, features["path"], features["leaf"], link_density, n_closed, n_opened, *_ = (
        zip(*blocks)
    )
    hashes, n_words = hash_words([text.encode() for text in texts])
    flat_indices = np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, n_words)
    flat_indices += hashes.view(np.int64) & (_WORD_BUCKETS - 1)
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    features["words"] = np.sqrt(counts / n_words[:, None])
    ends_sentence = [text[-1] in ".!?。" for text in texts]
    features["shape"] = np.column_stack(
        [
            np.tanh(np.log(n_words) / 3),
            link_density,
            ends_sentence,
            *np.tanh([n_closed, n_opened]),
        ]
    )
    return features


def _vectors(features: np.ndarray) -> np.ndarray:
    def unpack_masks(masks: np.ndarray) -> np.ndarray:
        mask_bytes = np.ascontiguousarray(masks).view(np.uint8).reshape(-1, 8)
        return np.unpackbits(
            mask_bytes, axis=1, count=len(PATH_BITS), bitorder="little"
        )

    paths = [unpack_masks(features["path"]), unpack_masks(features["leaf"])]
    return np.hstack([*paths, features["words"], features["shape"]], dtype=np.float32)


def _training_batches(examples: list[np.ndarray], n_steps: int) -> Iterator[Batch]:
    rng = np.random.default_rng(0)
    for _ in range(n_steps):
        indices = rng.integers(len(examples), size=_PAGES_PER_STEP)
        pages = [_augment_page(examples[index], rng) for index in indices]
        blocks = np.frombuffer(
            b"".join(page.tobytes() for page in pages), _BLOCK_FEATURES_DTYPE
        )
        yield _vectors(blocks), np.array([len(page) for page in pages]), blocks["label"]


def _augment_page(page: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the page unchanged, with semantic tags replaced by ``div``, or with random markup."""
    variant = rng.random()
    if variant < 0.25:
        return page
    page = page.copy()
    if variant < 0.45:
        for masks in (page["path"], page["leaf"]):
            masks[masks & (_CONTENT_MASK | _BOILERPLATE_MASK) != 0] |= path_mask("div")
            masks &= ~(_CONTENT_MASK | _BOILERPLATE_MASK)
        return page

    def choose(options: list):
        return options[rng.integers(len(options))]

    wrapper = path_mask("body") | choose(_WRAPPER_PATHS)
    container = wrapper | choose(_CONTAINER_PATHS)
    path = page["path"]
    leaf = page["leaf"]
    is_main = page["label"] == _MAIN
    path |= wrapper
    path[is_main] = path[is_main] & ~_CONTENT_MASK | container
    for row in np.flatnonzero(is_main & (rng.random(len(page)) < 0.25)):
        text_path, leaf[row] = choose(_TEXT_PATHS)
        path[row] = container | text_path
    path[is_main & (leaf & _HEADINGS != 0)] |= choose(
        [0, 0, path_mask("header"), path_mask(".header")]
    )
    page["shape"][:, -2:] = np.tanh(rng.poisson(1.3, (len(page), 2)))

    # Build synthetic boilerplate from the page's own blocks, so that only markup distinguishes it.
    rows = np.arange(len(page))
    positions = np.sort(rng.integers(len(page) + 1, size=4))
    page = page[
        np.insert(rows, positions, rng.integers(len(page), size=len(positions)))
    ]
    for row in positions + np.arange(len(positions)):
        boilerplate_path, (text_path, text_leaf) = choose(_BOILERPLATE_PATHS), choose(
            _TEXT_PATHS
        )
        could_be_headline = boilerplate_path & _HEADERS and text_leaf & _HEADINGS
        parent_path = wrapper if could_be_headline else choose([wrapper, container])
        page["path"][row] = parent_path | boilerplate_path | text_path
        page["leaf"][row], page["label"][row] = text_leaf, _OTHER
    return page
