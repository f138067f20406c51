"""Parse evidence, the JSON audit record that each stage writes for each run.

An evidence table has either the raw `body_json` string or the typed `body` struct already parsed by a ledger. Fields
are read as strings and converted afterwards, so a type mismatch affects only that field, not the whole record.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from millwright.functions.amounts import to_decimal
from millwright.model import to_ddl
from millwright.operators.frames import with_columns_evaluated_once

# Matches the end of a field name and its value, if that is a JSON number with a decimal point or an exponent.
_FLOAT_FIELD_PATTERN = r'("(?<=\w")\s*+:\s*+)(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _parse_text(field: Column) -> Column:
    return field


def _parse_number(field: Column) -> Column:
    return to_decimal(field, "decimal(38,19)")


def _parse_amount(field: Column) -> Column:
    return _parse_number(trim(field))


def _parse_named_numbers(field: Column) -> Column:
    pairs = map_entries(from_json(field, "map<string,string>"))
    return transform(
        pairs,
        lambda pair: struct(
            pair.key.alias("name"), _parse_amount(pair.value).alias("number")
        ),
    )


def _parse_issues(field: Column) -> Column:
    """Return a struct of `is_empty` (missing, null, or an empty string, array or object) and the array `length`."""
    is_empty = field.isNull() | field.rlike(r"^(\[\s*\]|\{\s*\})?\z")
    return struct(is_empty.alias("is_empty"), json_array_length(field).alias("length"))


def _parse_inputs(field: Column) -> Column:
    sha256, file_count = (
        get_json_object(field, f"$.{name}") for name in ("sha256", "arquivos_landing")
    )
    return struct(
        sha256.alias("sha256"), _parse_number(file_count).alias("arquivos_landing")
    )


def _parse_steps(field: Column) -> Column:
    return from_json(
        field, "array<struct<etapa string, status string, concluido string>>"
    )


def _files(field: Column) -> Column:
    entries = from_json(field, "array<string>")
    return transform(
        entries,
        lambda entry: from_json(entry, "path string, sha256 string, status string"),
    )


# The fields that audits read, grouped by parser.
_FIELDS_BY_PARSER = {
    _parse_text: (
        "etapa run_id status source_run parquet sha256_parquet planilha_sha256 sha256_origem sha256_manual "
        "sha256_classificacao"
    ),
    _parse_number: (
        "problemas documentos_validos linhas_anual linhas_geradas documentos_landing linhas_origem linhas_manual "
        "linhas os_distintas grupos os_registradas linhas_silver linhas_fato linhas_join os_distintas_sql "
        "arquivos_previstos"
    ),
    _parse_amount: "valor_total_gerado custo_total_brl valor_registrado_brl soma_silver_brl soma_sql_brl",
    _parse_named_numbers: "cardinalidade_setor linhas_por_mes",
    _parse_issues: (
        "erro erros divergencias erro_leitura_anual arquivos_invalidos arquivos_sem_codigo nomes_repetidos "
        "codigos_repetidos"
    ),
    _parse_inputs: "entrada",
    _parse_steps: "etapas",
    _files: "arquivos",
}
FIELD_PARSERS = {
    name: parser
    for parser, names in _FIELDS_BY_PARSER.items()
    for name in names.split()
}


def parse_evidence(
    evidence: DataFrame, fields: Iterable[str] = FIELD_PARSERS
) -> DataFrame:
    """Replace `body_json` with a `body` struct of `fields`, which is null unless the input is exactly one JSON object.

    Evidence that already has a `body` column is returned unchanged.
    """
    if "body" in evidence.columns:
        return evidence
    raw_types = dict.fromkeys(fields, "string")
    # Quote floats to preserve their precision, since the parser would otherwise read them as doubles.
    quoted_json = regexp_replace("body_json", _FLOAT_FIELD_PATTERN, '$1"$2"')
    # The parser also stops after the first value, so wrap the input in two sentinels to force a full parse. Input
    # that closes the array or opens another displaces a sentinel, and cannot forge one without containing its own hash.
    sentinel = concat(lit('{"seal":"'), "seal", lit('"}'))
    wrapped = concat(
        lit('{"bodies":['),
        sentinel,
        lit(","),
        quoted_json,
        lit(","),
        sentinel,
        lit("]}"),
    )
    envelope = from_json(
        wrapped,
        f"bodies array<struct<{to_ddl(raw_types)}, seal string>>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    parsed = with_columns_evaluated_once(
        evidence.withColumn("seal", F.hex(xxhash64("body_json"))), envelope=envelope
    )
    leading, body, trailing = (
        get("envelope.bodies", position) for position in range(3)
    )
    sentinels_match = (leading.seal == col("seal")) & (trailing.seal == col("seal"))
    typed_body = struct(
        *(FIELD_PARSERS[name](body[name]).alias(name) for name in raw_types)
    )
    valid_body = when(
        isnull("envelope.damage") & sentinels_match & body.isNotNull(), typed_body
    )
    return with_columns_evaluated_once(parsed, body=valid_body).drop(
        "body_json", "seal", "envelope"
    )


def get_readable_records(
    evidence: DataFrame, stages: Sequence[str], fields: Iterable[str]
) -> DataFrame:
    """Return the well-formed records of `stages` (all stages if empty), with a `body` containing at least `fields`."""
    filtered = evidence.filter(col("stage").isin(*stages)) if stages else evidence
    return parse_evidence(filtered, fields).filter(isnotnull("body"))


def as_count(number: Column) -> Column:
    """Cast a numeric body field to bigint regardless of its notation, or return null if it is not an integer."""
    return when(number % 1 == 0, number).try_cast("bigint")
