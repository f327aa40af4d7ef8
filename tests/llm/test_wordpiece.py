import random

import pytest
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from flightpulse.llm import queries
from flightpulse.llm.wordpiece import (
    LongestMatchAutomaton,
    count_tokens,
    load_wordpiece_vocabulary,
)
from tests.llm.corpus import collect_ordered_by_id, create_documents_df


def tokenize_greedy(word, vocabulary):
    n_tokens = 0
    while word:
        prefix = "##" if n_tokens else ""
        match_ends = [
            end for end in range(1, len(word) + 1) if prefix + word[:end] in vocabulary
        ]
        if not match_ends:
            return 0
        word, n_tokens = word[match_ends[-1] :], n_tokens + 1
    return n_tokens


@pytest.mark.parametrize("seed", range(30))
def test_automaton_token_count_matches_greedy_tokenizer(seed):
    rng = random.Random(seed)

    def generate_word(max_length):
        return "".join(rng.choices("aéè", k=rng.randint(1, max_length)))

    vocabulary = {rng.choice(("", "##")) + generate_word(4) for _ in range(40)}
    automaton = LongestMatchAutomaton(vocabulary)
    for word in (generate_word(12) for _ in range(300)):
        assert automaton.count(word.encode()) == tokenize_greedy(word, vocabulary)


def test_count_tokens_handles_punctuation_unknown_words_and_edge_cases(spark):
    vocabulary = ["a", "abcdx", "##b", "##c", "##cdy", "##dz", ","]
    texts = ["abcdz", "abcz abcdx", "ab,a!", None, "", " \n", "a" + "b" * 9_000_000]
    counts_df = count_tokens(create_documents_df(spark, texts), vocabulary)
    assert collect_ordered_by_id(counts_df, "n_words", "n_tokens", "n_unknown") == [
        (1, 4, 0),
        (2, 2, 1),
        (4, 5, 1),
        *[(0, 0, 0)] * 3,
        (1, 9_000_001, 0),
    ]


def test_sample_data_matches_reference_wordpiece_tokenizer(
    spark, small_dir, model_path
):
    vocabulary = ["[UNK]", *load_wordpiece_vocabulary(model_path)]
    token_to_id = {token: token_id for token_id, token in enumerate(vocabulary)}
    tokenizer = Tokenizer(models.WordPiece(token_to_id, max_input_chars_per_word=10**6))
    word_pattern = Regex(r"[!-/:-@\[-`{-~]|[^!-/:-@\[-`{-~ \t-\r]+")
    tokenizer.pre_tokenizer = pre_tokenizers.Split(word_pattern, "removed", invert=True)
    texts = collect_ordered_by_id(
        queries.read_table(spark, small_dir, "documents"), "text"
    )
    expected = [
        (len(encoding.ids), encoding.ids.count(0))
        for encoding in map(tokenizer.encode, texts)
    ]
    assert (
        collect_ordered_by_id(
            queries.token_counts(spark, small_dir), "n_tokens", "n_unknown"
        )
        == expected
    )
