import json
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from placeknot.llm import tokenizing
from placeknot.llm.packing import (
    PackingConfig,
    assemble_sequences,
    balance_steps,
    pack_sequences,
    pack_documents,
)
from placeknot.llm.tokenizing import DEFAULT_TOKENIZER, Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

FRAGMENTS = [
    *"aZßÉéÿ09 \n\t\x0b\x1c\x85\xa0'.,!_<|İΣς̸́山😀",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
# These sequences have a precomposed Unicode form only in lowercase.
FRAGMENTS += ["J\u030c", "H\u0331", "T\u0344", "W\u05b0\u030a"]


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def as_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(5000)),
    ]
    assert list(
        map(as_ids, Tokenizer(spark, tokenizer_path(name)).encode(pa.array(texts)))
    ) == reference_token_ids(texts, name)


def test_word_level_encoding_requires_compatible_tokenizer_pipeline(spark, tmp_path):
    assert tokenizing._supports_word_level_encoding(
        tokenizers.Tokenizer.from_file(tokenizer_path())
    )
    definition = json.loads(Path(tokenizer_path()).read_bytes())
    path = tmp_path / "phrases.json"
    text = "in New York"
    multiword_normalizer = {
        "type": "Replace",
        "pattern": {"String": "new york"},
        "content": "ny",
    }
    definition["normalizer"]["normalizers"].append(multiword_normalizer)
    path.write_text(json.dumps(definition))
    actual = [
        as_ids(ids) for ids in Tokenizer(spark, str(path)).encode(pa.array([text]))
    ]
    assert (
        actual == reference_token_ids([text], str(path)) != reference_token_ids([text])
    )


def test_packed_pieces_reconstruct_documents_and_fill_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
        *(prose(n, n * 7 % 900) for n in range(200)),
    ]
    input_df = documents(spark, [*texts, (3, texts[3]), (None, "kari")])
    config = PackingConfig(pool_bytes=400_000)
    pieces_df = pack_documents(input_df, Tokenizer(spark), config).checkpoint()
    reconstructed = defaultdict(list)
    sequences = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        assert (piece.start, piece.length) == (
            len(reconstructed[piece.doc_id]),
            len(as_ids(piece.ids)),
        )
        reconstructed[piece.doc_id] += as_ids(piece.ids)
    assert reconstructed == {
        n: [*ids, 1]
        for n, ids in zip(
            [*range(len(texts)), None], reference_token_ids([*texts, "kari"])
        )
    }

    for piece in pieces_df.orderBy("offset").collect():
        assert (piece.offset, piece.doc_tokens) == (
            len(sequences[piece.sequence_id]),
            len(reconstructed[piece.doc_id]),
        )
        sequences[piece.sequence_id] += as_ids(piece.ids)
    assembled = assemble_sequences(pieces_df).collect()
    assert all(
        as_ids(row.ids) == (sequences[row.sequence_id] + [0] * row.tier)[: row.tier]
        for row in assembled
    )
    assert (
        all(sum(row.piece_lengths) <= row.tier for row in assembled)
        and len({row.tier for row in assembled}) > 2
    )
    assert sum(sum(row.piece_lengths) < row.tier for row in assembled) <= 3
    assert (
        pack_documents(input_df.repartition(5), Tokenizer(spark), config)
        .exceptAll(pieces_df)
        .isEmpty()
    )


def test_short_documents_fill_remaining_capacity_of_long_windows():
    windows = pack_sequences([11, 5, 7, 3, 35, 2], [4, 8, 16])
    assert windows == {
        16: [[(16, 4, 16)], [(16, 4, 0)], [(11, 0, 0), (5, 1, 0)]],
        8: [[(7, 2, 0), (1, 5, 0)]],
        4: [[(3, 4, 32), (1, 5, 1)], [(3, 3, 0)]],
    }


def reference_first_fit(lengths, capacity):
    """Return the total padding and piece count for first-fit-decreasing packing into fixed-length sequences."""
    pieces = [
        min(capacity, length - start)
        for length in lengths
        for start in range(0, length, capacity)
    ]
    free_space = []
    for piece in sorted(pieces, reverse=True):
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= piece), None
        )
        if bin_index is None:
            free_space.append(capacity - piece)
        else:
            free_space[bin_index] -= piece
    return sum(free_space), len(pieces)


@pytest.mark.parametrize("typical_log_length", [3, 6, 7.5])
def test_padding_does_not_exceed_first_fit_with_at_most_one_extra_split_per_sequence(
    typical_log_length,
):
    rng = random.Random(2)
    tiers = PackingConfig().tiers
    lengths = [int(rng.lognormvariate(typical_log_length, 1)) + 1 for _ in range(2_000)]
    sequences = [
        (tier, window)
        for tier, windows in pack_sequences(lengths, tiers).items()
        for window in windows
    ]
    baseline_padding, baseline_pieces = reference_first_fit(lengths, tiers[-1])
    assert 0 <= sum(tier for tier, _ in sequences) - sum(lengths) <= baseline_padding
    assert sum(len(window) for _, window in sequences) <= baseline_pieces + len(
        sequences
    )


def test_steps_balance_tokens_and_attention_cost_across_ranks():
    config = PackingConfig()
    rng = random.Random(1)
    steps = defaultdict(lambda: np.zeros((8, 2)))
    windows = pack_sequences(
        [int(rng.lognormvariate(6, 1)) + 1 for _ in range(20_000)], config.tiers
    )
    for _, step, rank, window in balance_steps(windows, config):
        steps[step][rank] += [
            sum(piece.length**power for piece in window) for power in (1, 2)
        ]
    full_step_costs = [
        loads[:, 1]
        for loads in steps.values()
        if (loads[:, 0] == config.rank_tokens).all()
    ]
    assert len(full_step_costs) >= len(steps) - len(config.tiers) and all(
        costs.max() < 1.05 * costs.mean() for costs in full_step_costs
    )


def test_empty_input_returns_no_pieces_and_tiers_must_be_ascending(spark):
    assert pack_documents(documents(spark, []), Tokenizer(spark)).isEmpty()
    with pytest.raises(ValueError, match="rise"):
        PackingConfig(tiers=(512, 256))
