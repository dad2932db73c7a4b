import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from hearthbook.llm import packing
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 3), st.integers(0, 5)), max_size=40
    )
)
def test_best_fit_assigns_each_piece_to_fullest_compatible_bin(pieces):
    conflict_masks = {0: 0b10, 1: 0b01}
    encoded = [
        (size, 1 << source, conflict_masks.get(source, 0), 1 << cluster)
        for size, source, cluster in pieces
    ]
    bins: list[list[tuple]] = []
    for piece, placement in zip(
        pieces, packing.best_fit(encoded, packing.PackingLimits(10, max_sources=2))
    ):
        candidates = []
        for bin_id, bin_pieces in enumerate([*bins, []]):
            sizes, sources, clusters = zip(*bin_pieces, piece)
            sources_compatible = len(set(sources)) <= 2 and not {0, 1} <= set(sources)
            if (
                sum(sizes) <= 10
                and sources_compatible
                and len(set(clusters)) == len(clusters)
            ):
                candidates.append((-sum(sizes[:-1]), bin_id))
        negated_offset, bin_id = min(candidates)
        assert placement == (bin_id, -negated_offset)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(piece)


def test_bins_are_full_and_free_of_conflicts_across_pools(spark):
    rng = random.Random(0)
    texts = [
        generate_text(doc_id % 500, 1 + doc_id % 500 % 90) for doc_id in range(900)
    ]
    rows = [
        (doc_id, text, None, rng.choice("aaabcde")) for doc_id, text in enumerate(texts)
    ]
    limits = packing.PackingLimits(
        64, max_sources=2, kept_apart=(("a", "b"),), pool_size=400
    )
    bins, word_counts = defaultdict(list), Counter()
    placements_df = packing.compute_placements(documents(spark, rows), limits=limits)
    for row in placements_df.orderBy("offset").collect():
        assert (
            row.offset
            == sum(piece.n_words for piece in bins[row.bin_id])
            <= 64 - row.n_words
        )
        bins[row.bin_id].append(row)
        word_counts[row.doc_id] += row.n_words
    assert word_counts == {
        doc_id: len(split_words(text)) for doc_id, text in enumerate(texts)
    }
    assert sum(word_counts.values()) / (64 * len(bins)) > 0.97
    for pieces in bins.values():
        sources = {piece.source for piece in pieces}
        assert len(sources) <= 2 and sources != {"a", "b"}
        assert len({texts[piece.doc_id] for piece in pieces}) == len(pieces)


def test_packed_sequences_reconstruct_original_texts_exactly(spark):
    rows = [*EDGE_CASE_ROWS[:9], *EDGE_CASE_ROWS[10:], (1, "\n lead and  trail \t")]
    piece_counts = Counter()
    for row in packing.pack(documents(spark, rows)).collect():
        assert row.n_words == sum(len(split_words(text)) for text in row.texts) <= 2048
        assert len(set(row.doc_ids)) == len(row.doc_ids)
        piece_counts.update(zip(row.doc_ids, row.pieces, row.texts))
    for (doc_id, text), row_count in Counter(
        row[:2] for row in rows if split_words(row[1])
    ).items():
        pieces = sorted(piece for piece in piece_counts if piece[0] == doc_id)
        assert "".join(piece[2] for piece in pieces) == text
        assert {piece_counts.pop(piece) for piece in pieces} == {row_count}
    assert not piece_counts


def test_documents_in_same_non_null_cluster_use_separate_bins(spark):
    rows = [
        (1, "a", "x"),
        (2, "b", "x"),
        (3, "c", None),
        (3, "d", None),
        (4, None, "x"),
    ]
    placements = packing.compute_placements(
        documents(spark, rows), cluster="lang"
    ).collect()
    bin_by_doc_id = {row.doc_id: row.bin_id for row in placements}
    assert bin_by_doc_id[1] != bin_by_doc_id[2] and bin_by_doc_id[4] is None
    assert sorted(Counter(row.bin_id for row in placements).values()) == [1, 1, 3]


def test_empty_input_returns_no_placements(spark):
    assert packing.compute_placements(documents(spark, [])).isEmpty()
