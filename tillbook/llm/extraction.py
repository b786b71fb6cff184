"""Main text extraction from web pages using a linear-chain conditional random field (CRF).

The leaf blocks of a page form a chain, and each is either main text or boilerplate. Features of a
block's ancestors and text score its label, transition weights score adjacent labels, and
Viterbi decoding finds the best label sequence for the page. See Spousta, Marek and Pecina,
"Victor: the web-page cleaning tool", 2008. Parsing and decoding run on executors without a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, xxhash64

from tillbook.llm.batches import map_arrow_slices
from tillbook.llm.learning import Adam
from tillbook.llm.page_blocks import (
    TITLE_REGIONS,
    extract_block_features,
    parse_leaf_blocks,
    find_page_titles,
)

MAX_CHAINS = 2000
SAMPLE_PAGES = 300

_CHAIN_BLOCKS = 64


@dataclass(frozen=True)
class CrfExtractor:
    """A trained CRF: feature weights for the main text label, and ``transitions[from][to]``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def main_text(self, html: str | None) -> str:
        """Return the blocks of a page that are labelled as main text, one per line."""
        blocks = parse_leaf_blocks(html)
        scores = [
            sum(self.weights.get(f, 0.0) for f in features)
            for features in extract_block_features(blocks)
        ]
        return "\n".join(
            block.text for block in compress(blocks, self.best_labels(scores))
        )

    def best_labels(self, scores: Sequence[float]) -> list[bool]:
        """Return the Viterbi path given each block's main text score; ties go to boilerplate."""
        (out_to_out, out_to_in), (in_to_out, in_to_in) = self.transitions
        if not scores:
            return []
        out_score = 0.0
        in_score = scores[0]
        backpointers = []
        for score in scores[1:]:
            out_candidates = out_score + out_to_out, in_score + in_to_out
            in_candidates = out_score + out_to_in, in_score + in_to_in
            backpointers.append(
                (
                    out_candidates[1] > out_candidates[0],
                    in_candidates[1] > in_candidates[0],
                )
            )
            out_score = max(out_candidates)
            in_score = max(in_candidates) + score
        labels = [in_score > out_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def extract_main_text(
    pages: DataFrame, extractor: CrfExtractor, html: str = "html"
) -> DataFrame:
    """Replace the HTML column with the extracted ``text`` and its length, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines; ``<br>`` ends a block. Null, empty or all-boilerplate pages produce an
    empty string. Long or malformed pages are parsed in full. Each input row produces one output
    row, and other columns are preserved unless their names collide with the new ones.
    """

    def extract_batch(column: pa.Array) -> list[list]:
        texts = list(map(extractor.main_text, column.to_pylist()))
        return [texts, list(map(len, texts))]

    return map_arrow_slices(pages, [html], extract_batch, "text string, n_chars long")


def label_pages_from_markup(
    pages: DataFrame, sample_size: int = SAMPLE_PAGES
) -> DataFrame:
    """Return ``html`` and ``main_text`` for sampled pages whose markup identifies the article.

    About ``sample_size`` distinct pages are sampled by hash. Teasers and comments also use
    ``<article>``, so only the one containing the page's single title counts. The label is that
    title plus any article text that is not marked up as another region.
    """

    def label_batch(column: pa.Array) -> list:
        return [column, list(map(_extract_text_from_markup, column.to_pylist()))]

    n_buckets = max(pages.count() // sample_size, 1)
    sample = pages.select("html").filter(xxhash64("html") % n_buckets == 0).distinct()
    labelled = map_arrow_slices(
        sample, ["html"], label_batch, "html string, main_text string"
    )
    return labelled.filter(col("main_text") != "")


def train(labelled_pages: DataFrame, max_chains: int = MAX_CHAINS) -> CrfExtractor:
    """Train the CRF on pages with ``html`` and ``main_text`` (one block per line).

    Executors split pages into labelled chains of at most 64 blocks, and up to ``max_chains`` are
    sampled and collected to the driver. Unlabelled rows are ignored. With no labelled rows, the
    model classifies everything as boilerplate.
    """

    def build_chains(htmls: pa.Array, texts: pa.Array) -> list[list]:
        return [list(map(_build_labelled_chains, htmls.to_pylist(), texts.to_pylist()))]

    valid_pages = labelled_pages.select("html", "main_text").dropna()
    schema = (
        "chains array<struct<features array<array<string>>, labels array<boolean>>>"
    )
    chains = map_arrow_slices(
        valid_pages, ["html", "main_text"], build_chains, schema
    ).select(inline("chains"))
    hash_ordered = chains.withColumn("lot", xxhash64("features", "labels")).orderBy(
        "lot"
    )
    sample = hash_ordered.limit(max_chains).toArrow()
    return _fit_crf(
        sample["features"].combine_chunks(), sample["labels"].combine_chunks()
    )


def _extract_text_from_markup(html: str | None) -> str:
    """Return the text of the article containing the page title, or "" if the markup is ambiguous."""
    blocks = parse_leaf_blocks(html)
    titles = [block.place for block in find_page_titles(blocks)]
    if (
        len(titles) != 1
        or not titles[0].article
        or titles[0].regions not in TITLE_REGIONS
    ):
        return ""
    article_blocks = (
        block for block in blocks if block.place.article == titles[0].article
    )
    return "\n".join(
        b.text
        for b in article_blocks
        if b.place in titles or b.place.regions == ("article",)
    )


def _build_labelled_chains(html: str, main_text: str) -> list[tuple]:
    blocks = parse_leaf_blocks(html)
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    features = list(map(sorted, extract_block_features(blocks)))
    labels = [False] * len(blocks)
    for start, _, size in SequenceMatcher(
        None, [b.text for b in blocks], lines
    ).get_matching_blocks():
        labels[start : start + size] = [True] * size
    chains = (
        slice(start, start + _CHAIN_BLOCKS)
        for start in range(0, len(blocks), _CHAIN_BLOCKS)
    )
    return [(features[chain], labels[chain]) for chain in chains]


def _fit_crf(
    features: pa.Array, labels: pa.Array, n_steps: int = 150, l2_penalty: float = 0.1
) -> CrfExtractor:
    """Maximise the L2-penalised log-likelihood, whose gradient is observed minus expected counts."""
    if not len(labels):
        return CrfExtractor({}, [[0, 0], [0, 0]])
    encoded = features.flatten().flatten().dictionary_encode()
    feature_ids = encoded.indices.to_numpy()
    block_ids = pc.list_parent_indices(features.flatten()).to_numpy()
    mask = np.arange(_CHAIN_BLOCKS) < labels.value_lengths().to_numpy()[:, None]
    targets = np.zeros(mask.shape, int)
    targets[mask] = labels.flatten().to_numpy(zero_copy_only=False)
    observed_counts = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )

    weights = Adam(np.zeros(len(encoded.dictionary)))
    transitions = Adam(np.zeros((2, 2)))
    scores = np.zeros(mask.shape)
    for step in range(n_steps):
        scores[mask] = np.bincount(block_ids, weights.value[feature_ids])
        marginals, expected_counts = forward_backward(scores, mask, transitions.value)
        gradient = np.bincount(feature_ids, (marginals - targets)[mask][block_ids])
        lr = 0.3 * (1 - step / n_steps)
        weights.step(gradient + l2_penalty * weights.value, lr)
        transitions.step(
            expected_counts
            - observed_counts.reshape(2, 2)
            + l2_penalty * transitions.value,
            lr,
        )
    feature_weights = dict(zip(encoded.dictionary.to_pylist(), weights.value.tolist()))
    return CrfExtractor(feature_weights, transitions.value.tolist())


def forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's marginal probability of being main text, and expected transition counts.

    Runs the forward-backward algorithm over chains padded to the same length.
    """

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    emissions = np.stack([np.ones_like(scores), np.exp(scores)], axis=-1)
    exp_transitions = np.exp(transitions.astype(float))
    forward = normalize(emissions)
    backward = np.ones_like(emissions)
    for t in range(1, scores.shape[1]):
        forward[:, t] = normalize(forward[:, t - 1] @ exp_transitions * emissions[:, t])
    for t in range(scores.shape[1] - 1, 0, -1):
        message = normalize((emissions[:, t] * backward[:, t]) @ exp_transitions.T)
        backward[:, t - 1] = np.where(mask[:, t, None], message, 1)

    transition_mask = mask[:, 1:]
    prefix = forward[:, :-1][transition_mask]
    suffix = (emissions * backward)[:, 1:][transition_mask]
    pair_scores = prefix[:, :, None] * exp_transitions * suffix[:, None, :]
    expected_counts = normalize(pair_scores.reshape(-1, 4)).sum(axis=0).reshape(2, 2)
    return normalize(forward * backward)[..., 1], expected_counts
