"""Column expressions for review text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover, "english"),
# 181 words in its own order.  Tokens equal to one of these are removed.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)

# White space as keyword search splits it: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"


def letter_tokens(text: Column) -> Column:
    """Maximal runs of a-z in the lower-cased text, in order; null stays null."""
    return F.regexp_extract_all(F.lower(text), F.lit("([a-z]+)"), 1)


def is_stop_word(token: Column) -> Column:
    return token.isin(*ENGLISH_STOP_WORDS)


def without_stop_words(tokens: Column) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    return F.filter(tokens, lambda t: ~is_stop_word(t))


def whitespace_tokens(text: Column) -> Column:
    """Lower-cased text split at every run of white space; punctuation stays."""
    return F.split(F.lower(text), WHITESPACE_RUN, -1)


def keyword_list(keywords: Column) -> Column:
    """The non-empty ``-``-separated parts of a keyword string, as written."""
    return F.filter(F.split(keywords, "-", -1), lambda k: k != F.lit(""))


def strip_whitespace(value: Column) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(value, "^\\s+|\\s+$", "")


def comma_items(value: Column) -> Column:
    """Comma-separated items, each trimmed of white space, empty items dropped."""
    return F.filter(F.transform(F.split(value, ",", -1), strip_whitespace),
                    lambda x: x != F.lit(""))
