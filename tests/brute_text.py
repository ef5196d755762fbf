"""A direct, row-at-a-time statement of the text rules, used only to test the Spark plans.

It reads the tables with DuckDB into Python objects and applies each rule as
written, with loops instead of joins and windows.
"""

from __future__ import annotations

import re

import duckdb

from venuerec.functions.text import ENGLISH_STOP_WORDS
from venuerec.operators.lexicon import ASPECT_RULES, POS_ORDER, SUFFIX_RULES

STOP = set(ENGLISH_STOP_WORDS)


def _rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in ["review", "lex_sense", "lex_synset", "lex_hypernym", "lex_exception", "lex_tag"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


class Lexicon:
    def __init__(self, data_dir: str):
        self.lemma_pos = set()
        first = {}
        first_adj = {}
        for lemma, pos, sense_no, synset in _rows(data_dir, "SELECT lemma, pos, sense_no, synset_id FROM lex_sense"):
            self.lemma_pos.add((lemma, pos))
            if lemma not in first or (sense_no, pos) < first[lemma][:2]:
                first[lemma] = (sense_no, pos, synset)
            if pos == "a" and (lemma not in first_adj or sense_no < first_adj[lemma][0]):
                first_adj[lemma] = (sense_no, synset)
        self.first = first
        self.exceptions = {}
        for form, pos, lemma in _rows(data_dir, "SELECT DISTINCT form, pos, lemma FROM lex_exception ORDER BY lemma"):
            self.exceptions.setdefault((form, pos), []).append(lemma)
        self.tags = dict(_rows(data_dir, "SELECT word, tag FROM lex_tag"))
        synsets = {s: (h, p) for s, h, p, _ in _rows(data_dir, "SELECT * FROM lex_synset")}
        self.heads = {s: v[0] for s, v in synsets.items()}
        self.opinion = {lemma: synsets.get(syn, (None, None))[1] for lemma, (_, syn) in first_adj.items()}
        parents = {}
        for syn, ord_, parent in _rows(data_dir, "SELECT DISTINCT synset_id, ord, parent_id FROM lex_hypernym"):
            if syn not in parents or ord_ > parents[syn][0]:
                parents[syn] = (ord_, parent)
        self.parents = {k: v[1] for k, v in parents.items()}

    def base_form(self, token: str):
        for pos in POS_ORDER:
            cands = [token]
            if (token, pos) in self.exceptions:
                cands += self.exceptions[(token, pos)]
            else:
                cands += [token[: len(token) - len(old)] + new for old, new in SUFFIX_RULES[pos] if token.endswith(old)]
            for c in cands:
                if (c, pos) in self.lemma_pos:
                    return c
        return None

    def word_class(self, lemma: str) -> str:
        first_pos = self.first[lemma][1]
        tag = self.tags.get(lemma)
        if first_pos == "n" and tag == "NN":
            return "noun"
        if first_pos == "a" or tag in ("JJ", "JJS"):
            return "opinion"
        return "other"

    def ancestors(self, synset: str) -> list:
        path = [synset]
        out = []
        while synset in self.parents and self.parents[synset] not in path:
            synset = self.parents[synset]
            path.append(synset)
            out.append(synset)
        return out

    def aspect(self, lemma: str):
        heads = {self.heads.get(a) for a in self.ancestors(self.first[lemma][2])}
        for name, words, ancestor_words in ASPECT_RULES:
            if lemma in words or heads & set(ancestor_words):
                return name
        return None


def tokens(text: str) -> list:
    return [t for t in re.findall("[a-z]+", text.lower()) if t not in STOP]


def sequence(lex: Lexicon, lemmas: list) -> list:
    out = []
    for lemma in lemmas:
        wc = lex.word_class(lemma)
        if wc == "noun":
            a = lex.aspect(lemma)
            if a:
                out.append((a, "aspect"))
        elif wc == "opinion":
            out.append((lemma, "opinion"))
    return out


def pairs(lex: Lexicon, seq: list) -> list:
    mentions = [i for i, (_, k) in enumerate(seq) if k == "aspect"]
    used = set()
    result = []
    for j, m in enumerate(mentions):
        lo = mentions[j - 1] if j > 0 else -1
        hi = mentions[j + 1] if j + 1 < len(mentions) else len(seq)
        best = None
        for i in range(lo + 1, hi):
            word, kind = seq[i]
            if kind != "opinion" or i in used or lex.opinion.get(word) is None:
                continue
            if best is None or abs(i - m) <= abs(best - m):
                best = i
        if best is not None:
            used.add(best)
            result.append((m, seq[m][0], best, seq[best][0], lex.opinion[seq[best][0]]))
    return result


def review_scores(data_dir: str):
    """(lemmas per review, sequences, pairs, scores) as dictionaries keyed by review_id."""
    lex = Lexicon(data_dir)
    reviews = _rows(data_dir, "SELECT DISTINCT review_id, business_id, stars, text FROM review WHERE text IS NOT NULL")
    lemmas, seqs, prs, scores = {}, {}, {}, {}
    for rid, bid, stars, text in reviews:
        lem = [b for b in (lex.base_form(t) for t in tokens(text)) if b is not None]
        lemmas[rid] = (bid, stars, lem)
        if not lem:
            continue
        seq = sequence(lex, lem)
        seqs[rid] = seq
        pr = pairs(lex, seq)
        prs[rid] = pr
        raw = []
        for aspect in ("food", "environment", "service", "price"):
            vals = [p[4] for p in pr if p[1] == aspect]
            raw.append(sum(vals) / len(vals) if vals else 0.0)
        scores[rid] = (bid, stars, [None if stars is None else stars * r for r in raw])
    return lemmas, seqs, prs, scores
