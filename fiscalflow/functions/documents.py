"""Column jobs over uploaded invoice documents.

* routing by MIME type (falling back to the file extension),
* the content fingerprint (MD5) that the registry uses as duplicate key,
* UTF-8 decoding that drops invalid bytes, done with a hex-level regex in the
  JVM so that a genuine U+FFFD in the file survives,
* NF-e XML fields through ``from_xml`` with a corrupt-record column,
* expense categories from keywords.

Parsing the extractor's JSON replies is the one step that runs Python: strict
JSON (no trailing content, numbers kept as written) is not expressible with
Spark's lenient JSON and variant readers, so it is an Arrow-batched
``pandas_udf`` over the reply column only.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.functions.text import fold, whole_word_pattern
from fiscalflow.functions.values import decimal_text, iso_date

# ------------------------------------------------------------------ routing

XML_MIMES = ("text/xml", "application/xml")

# File extension -> MIME type, used only when the upload carries no MIME type.
EXTENSION_MIMES = {
    ".xml": "application/xml",
    ".jpg": "image/jpeg",
    ".jpeg": "image/jpeg",
    ".png": "image/png",
    ".pdf": "application/pdf",
}


def effective_mime(mime: Column, path: Column) -> Column:
    lower_path = F.lower(path)
    from_ext = None
    for ext, m in EXTENSION_MIMES.items():
        cond = lower_path.endswith(ext)
        from_ext = F.when(cond, F.lit(m)) if from_ext is None else from_ext.when(cond, F.lit(m))
    return F.when(mime.isNotNull(), F.lower(F.trim(mime))).otherwise(from_ext)


def document_kind(m: Column) -> Column:
    """``xml``, ``image``, ``pdf`` or ``rejected`` for an effective MIME type."""
    return (
        F.when(m.isin(*XML_MIMES), F.lit("xml"))
        .when(m.startswith("image/"), F.lit("image"))
        .when(m == "application/pdf", F.lit("pdf"))
        .otherwise(F.lit("rejected"))
    )


def fingerprint(content: Column) -> Column:
    """Lower-case hex MD5 of the raw bytes."""
    return F.md5(content)


# ------------------------------------------------------------------ UTF-8

_CONT = "[89AB][0-9A-F]"
# Well-formed UTF-8 byte sequences (Unicode Table 3-7) written over hex pairs.
_UTF8_SEQUENCE = "|".join(
    [
        "[0-7][0-9A-F]",
        f"(?:C[2-9A-F]|D[0-9A-F]){_CONT}",
        f"E0[AB][0-9A-F]{_CONT}",
        f"(?:E[1-9A-C]|E[EF]){_CONT}{_CONT}",
        f"ED[89][0-9A-F]{_CONT}",
        f"F0(?:9[0-9A-F]|[AB][0-9A-F]){_CONT}{_CONT}",
        f"F[1-3]{_CONT}{_CONT}{_CONT}",
        f"F48[0-9A-F]{_CONT}{_CONT}",
    ]
)
_KEEP_VALID_BYTES = f"((?:{_UTF8_SEQUENCE})+)|[0-9A-F]{{2}}"


def decode_utf8_dropping_invalid(content: Column) -> Column:
    """Decode bytes as UTF-8, silently dropping every byte outside a valid sequence.

    Valid content is cast directly.  Otherwise the bytes are hex-encoded and a
    regex keeps runs of well-formed sequences; since every match consumes whole
    hex pairs, scanning stays aligned on byte boundaries.
    """
    raw = content.cast("string")
    cleaned = F.unhex(F.regexp_replace(F.hex(content), _KEEP_VALID_BYTES, "$1")).cast("string")
    return F.when(F.is_valid_utf8(raw), raw).otherwise(F.coalesce(cleaned, F.lit("")))


# ------------------------------------------------------------------ NF-e XML

_INF_NFE = "ide STRUCT<dhEmi: STRING>, emit STRUCT<CNPJ: STRING>, total STRUCT<ICMSTot: STRUCT<vNF: STRING>>"
# Elements of an item's ``prod`` -> item columns.
NFE_ITEM_FIELDS = {
    "cProd": "codigo_produto",
    "xProd": "descricao_produto",
    "NCM": "codigo_ncm_sh",
    "CFOP": "cfop",
    "qCom": "quantidade",
    "uCom": "unidade",
    "vUnCom": "valor_unitario",
    "vProd": "valor_total",
}
_DET = f"det ARRAY<STRUCT<_nItem: STRING, prod: STRUCT<{', '.join(f'{name}: STRING' for name in NFE_ITEM_FIELDS)}>>>"


def _nfe_schema(inf_nfe: str) -> str:
    return f"NFe STRUCT<infNFe: STRUCT<{inf_nfe}>>, infNFe STRUCT<{inf_nfe}>, _corrupt_record STRING"


# Comments, instructions and a document type may stand around the root element, and
# character data within it may look like any of them or like elements.
_AROUND_ROOT = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>"
_ROOT_NAME = r"^\s*<(?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*)"
_CLOSING_NAME = r"</(?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*)\s*>\s*\z"
_EMPTY_ROOT = r"^\s*<[^<>]*/>\s*\z"


def _item_texts(det: Column) -> Column:
    """One item's columns as trimmed text; a missing or empty element is null."""
    texts = {"numero_produto": det["_nItem"]} | {column: det["prod"][name] for name, column in NFE_ITEM_FIELDS.items()}
    return F.struct(*(F.nullif(F.trim(text), F.lit("")).alias(column) for column, text in texts.items()))


def nfe_fields(content: Column, items: bool = False) -> Column:
    """Struct ``(ok, cnpj, dh_emi, data_emissao, valor_total)`` read from NF-e XML bytes.

    With ``items`` also ``itens``: the texts of every item, in document order.

    ``ok`` is false when the text is not well-formed (the parser's corrupt
    record, or content after the root element) or the root is neither
    ``nfeProc`` nor ``NFe``.  Namespaces and prefixes are ignored.
    """
    text = F.regexp_replace(content.cast("string"), "^\ufeff", "")
    bare = F.regexp_replace(text, _AROUND_ROOT, "")
    root = F.regexp_extract(bare, _ROOT_NAME, 1)
    closing = F.regexp_extract(bare, _CLOSING_NAME, 1)
    # Neither root ever holds an element of its own name, so a second one is a second root.
    once = F.regexp_count(bare, F.concat(F.lit(r"<(?:[A-Za-z_][\w.-]*:)?"), root, F.lit(r"[\s/>]"))) == 1
    parsed = F.from_xml(
        text,
        _nfe_schema(f"{_INF_NFE}, {_DET}" if items else _INF_NFE),
        {
            "ignoreNamespace": "true",
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "_corrupt_record",
        },
    )
    inf = F.when(root == "nfeProc", parsed["NFe"]["infNFe"]).otherwise(parsed["infNFe"])
    ok = (
        parsed.isNotNull()
        & parsed["_corrupt_record"].isNull()
        & root.isin("nfeProc", "NFe")
        & ((closing == root) | bare.rlike(_EMPTY_ROOT))
        & once
    )
    ok = F.coalesce(ok, F.lit(False))
    dh = inf["ide"]["dhEmi"]
    amount = F.regexp_replace(F.trim(inf["total"]["ICMSTot"]["vNF"]), ",", ".")
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.trim(inf["emit"]["CNPJ"])).alias("cnpj"),
        F.when(ok, dh).alias("dh_emi"),
        F.when(ok, iso_date(F.substring(F.trim(dh), 1, 10))).alias("data_emissao"),
        F.when(ok, decimal_text(amount, 18, 2)).alias("valor_total"),
        *([F.when(ok, F.transform(inf["det"], _item_texts)).alias("itens")] if items else []),
    )


# ------------------------------------------------------------------ replies

REPLY_FIELDS = ("cnpj", "data", "valor", "tipo_despesa", "explicacao")
REPLY_SCHEMA = T.StructType(
    [T.StructField("ok", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in REPLY_FIELDS]
    + [
        T.StructField("valor_is_number", T.BooleanType()),
        T.StructField("tem_tipo_despesa", T.BooleanType()),
    ]
)


class _Number(str):
    """A JSON number kept exactly as written."""


def _reject_constant(name: str) -> object:
    raise ValueError(f"not strict JSON: {name}")


def _member_text(value: object) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return _as_written(value)


def _as_written(value: object) -> str:
    """JSON text of a nested value, with numbers as the reply has them."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, list):
        return f"[{','.join(map(_as_written, value))}]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_as_written(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def json_candidate(reply: str | None) -> str | None:
    """The text to parse: the first ```json fence (closed or not), else the whole reply."""
    if reply is None:
        return None
    text = reply.strip()
    marker = "```json"
    at = text.find(marker)
    if at >= 0:
        rest = text[at + len(marker):]
        end = rest.find("```")
        text = (rest if end < 0 else rest[:end]).strip()
    return text


def parse_reply(reply: str | None) -> dict:
    """Parse one reply as a strict JSON object with members; see :data:`REPLY_SCHEMA`."""
    empty = {name: None for name in REPLY_SCHEMA.names}
    empty["ok"] = False
    candidate = json_candidate(reply)
    if candidate is None:
        return empty
    try:
        obj = json.loads(
            candidate,
            parse_float=_Number,
            parse_int=_Number,
            parse_constant=_reject_constant,
        )
        if not isinstance(obj, dict) or not obj:
            return empty
        out = {"ok": True} | {name: _member_text(obj.get(name)) for name in REPLY_FIELDS}
        # Half of a surrogate pair is no text that a column can hold.
        "".join(text for text in out.values() if isinstance(text, str)).encode()
    except (ValueError, RecursionError):
        return empty
    out["valor_is_number"] = isinstance(obj.get("valor"), _Number)
    out["tem_tipo_despesa"] = "tipo_despesa" in obj
    return out


@F.pandas_udf(REPLY_SCHEMA)
def parse_replies_udf(replies: pd.Series) -> pd.DataFrame:
    rows = [parse_reply(None if r is None or r is pd.NA else r) for r in replies]
    return pd.DataFrame(rows, columns=REPLY_SCHEMA.names)


def parse_reply_col(reply: Column) -> Column:
    return parse_replies_udf(reply)


# ------------------------------------------------------------------ categories

# Expense categories in priority order, each with the whole words that select it
# (the category's own name plus the keywords of the sample prompt).
EXPENSE_CATEGORIES: list[tuple[str, list[str]]] = [
    ("Alimentação", ["ALIMENTACAO"]),
    ("Aluguel", ["ALUGUEL"]),
    ("Combustível", ["COMBUSTIVEL", "GASOLINA", "ETANOL", "DIESEL", "GNV"]),
    ("Energia", ["ENERGIA"]),
    ("Escritório", ["ESCRITORIO"]),
    ("Internet", ["INTERNET"]),
    ("Telefone", ["TELEFONE", "TELEFONIA", "CELULAR", "OI", "CLARO", "TIM"]),
]


def classify_expense(text: Column, rules: list[tuple[str, list[str]]] | None = None) -> Column:
    """First category with a whole-word keyword in the folded text, else ``''``.

    A word is a maximal run of ``A-Z`` and ``0-9`` after upper-casing and
    removing accents.
    """
    folded = fold(text)
    out = None
    for name, words in rules or EXPENSE_CATEGORIES:
        cond = folded.rlike(whole_word_pattern(words, "A-Z0-9"))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(""))
