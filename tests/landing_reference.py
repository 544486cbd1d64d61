"""A plain-Python reading of landing files, line by line, to check the Spark one."""

from __future__ import annotations

import csv

TOKENS = {"", "NA", "N/A", "null", "-"}
HEADER = ("departamento", "provincia", "cultivo", "ano", "mes", "siembra", "cosecha",
          "produccion", "verde_actual", "precio_chacra")


def decode(content: bytes) -> tuple[str, str]:
    try:
        text = content.decode("utf-8")
        return ("UTF-8", text[1:] if text.startswith("﻿") else text)
    except UnicodeDecodeError:
        return ("ISO-8859-1", content.decode("latin-1"))


def manifest_row(name, modified, content):
    enc, text = decode(content)
    header = None
    if content:
        first = text.split("\n", 1)[0]
        header = first[:-1] if first.endswith("\r") else first
    return (name, len(content), modified, content.count(b"\n"), enc, header)


def scan_rows(name, content):
    enc, text = decode(content)
    lines = [l[:-1] if l.endswith("\r") else l for l in text.split("\n")]
    lines = [l for l in lines if l != ""]
    out = []
    for no, line in enumerate(lines[1:], start=2):
        fields = next(csv.reader([line]))
        fields = (fields + [None] * 10)[:10]
        fields = [None if f is None or f in TOKENS else f for f in fields]
        out.append((name, enc, no, *fields))
    return out


def head_tail_rows(name, content, n=5):
    _, text = decode(content)
    if text == "":
        return []
    body = text[:-1] if text.endswith("\n") else text
    lines = [l[:-1] if l.endswith("\r") else l for l in body.split("\n")]
    total = len(lines)
    rows = [(name, "head", i + 1, lines[i]) for i in range(min(n, total))]
    rows += [(name, "tail", i + 1, lines[i]) for i in range(max(0, total - n), total)]
    return rows
