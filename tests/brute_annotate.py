"""A direct, single-process statement of the matching rules, used as the
oracle for the distributed annotator."""

from __future__ import annotations

import pandas as pd
import regex

NULL_TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def toks(text):
    return TOKEN.findall(text.lower())


def usable(v):
    return v is not None and not (isinstance(v, float)) and v not in NULL_TOKENS


def gate(v):
    return v is not None and isinstance(v, str) and not (v.strip() == "" or v.isspace()) and len(v) >= 10


def mentions_of(tokens, entries, max_len):
    out, pos, n = [], 0, len(tokens)
    while pos < n:
        found = 0
        for length in range(min(max_len, n - pos), 0, -1):
            if " ".join(tokens[pos:pos + length]) in entries:
                found = length
                break
        if found:
            out.append((pos, found, " ".join(tokens[pos:pos + found])))
            pos += found
        else:
            pos += 1
    return out


def brute_mentions(base_dir):
    projects = pd.read_parquet(f"{base_dir}/grant_projects.parquet")
    abstracts = pd.read_parquet(f"{base_dir}/grant_abstracts.parquet")
    vocab = pd.read_parquet(f"{base_dir}/vocab_terms.parquet")
    stops = set(pd.read_parquet(f"{base_dir}/stop_words.parquet").word.dropna())
    entries = set()
    for t in vocab.norm_text.dropna():
        tk = toks(t)
        if tk and tk[0] not in stops:
            entries.add(" ".join(tk))
    max_len = max((len(e.split(" ")) for e in entries), default=1)
    titled = projects[projects.project_title.map(usable)]
    rows = set()
    for app, title in zip(titled.application_id, titled.project_title):
        for pos, length, term in mentions_of(toks(title), entries, max_len):
            rows.add((int(app), "title", None, pos, length, term))
    ids = set(int(a) for a in titled.application_id)
    for app, text, line in zip(abstracts.application_id, abstracts.abstract_text, abstracts.line_no):
        if int(app) in ids and gate(text):
            for pos, length, term in mentions_of(toks(text), entries, max_len):
                rows.add((int(app), "abstract", int(line), pos, length, term))
    return rows
