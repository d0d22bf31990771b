"""Employment records: typed views over the raw text, repeat handling and the current row per record.

``parse_records`` applies the same conversions as the bronze load, straight to the raw text columns, so a report
can run over the landed rows without writing the bronze table first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.config import PAY_COLUMNS
from lakeforge.functions.values import code_prefix, decimal_comma, int_of_text, lenient_int

# Landing columns that say where a line came from; everything else is record content.
LANDING_COLUMNS = ("source_file", "line_no")

# Integer-coded attribute columns that reports read as "the integer the text denotes".
INT_CODE_COLUMNS = (
    "mes_admissao",
    "vinculo_ativo_31_12",
    "tipo_vinculo",
    "sexo_trabalhador",
    "idade",
    "raca_cor",
    "escolaridade_apos_2005",
    "qtd_hora_contr",
    "tamanho_estabelecimento",
    "ind_trab_intermitente",
)


def content_columns(raw: DataFrame) -> list[str]:
    """The raw record columns: every column except the landing columns."""
    return [c for c in raw.columns if c not in LANDING_COLUMNS]


def parse_records(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed columns from raw register text, as the bronze load converts them.

    ``municipio`` and ``motivo_desligamento`` become the integer their text denotes, ``mes_desligamento`` its
    leading integer, ``uf`` the integer of the first two characters of ``municipio``'s text, the fifteen pay
    columns doubles from decimal-comma text, and the coded attributes integers. With ``keep_text`` the raw text of
    the converted columns is kept under ``<name>_text``.
    """
    present = set(raw.columns)
    converted = {}
    if "municipio" in present:
        converted["uf"] = code_prefix("municipio")
        converted["municipio"] = int_of_text("municipio")
    if "motivo_desligamento" in present:
        converted["motivo_desligamento"] = int_of_text("motivo_desligamento")
    if "mes_desligamento" in present:
        converted["mes_desligamento"] = lenient_int("mes_desligamento")
    for c in PAY_COLUMNS:
        if c in present:
            converted[c] = decimal_comma(c)
    for c in INT_CODE_COLUMNS:
        if c in present:
            converted[c] = int_of_text(c)
    if "tempo_emprego" in present:
        converted["tenure"] = decimal_comma("tempo_emprego")
    if keep_text:
        raw = raw.withColumns({f"{c}_text": F.col(c) for c in converted if c in present})
    return raw.withColumns(converted)


def is_terminated(reason_col: str = "motivo_desligamento"):
    """A relationship ended during the year: a reason is given and it is not 0."""
    c = F.col(reason_col)
    return c.isNotNull() & (c != 0)


def content_digest(raw: DataFrame) -> Column:
    """A 96-bit digest of a record's content: xxHash64 and Murmur3 over all raw record columns.

    Both hashes skip NULL fields, so a bit mask of which fields are NULL is hashed too, keeping NULL distinct
    from any text and from a NULL in another position. Jobs group on the digest together with ``id_vinculo``
    (itself part of the content), so a false match would need two different declarations of the same record
    to collide in 96 bits; grouping on 12 bytes instead of every text column keeps shuffles small and costs a
    fraction of a serialised encoding.
    """
    cols = content_columns(raw)
    nulls = sum((F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)), F.lit(0))
    return F.struct(F.xxhash64(*cols, nulls).alias("h64"), F.hash(*cols, nulls).alias("h32"))


def dedupe_copies(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct record content with ``copies``; ``keep`` names the raw columns to carry along.

    Rows are grouped on the content digest, with map-side partial counts, so exact copies of a file delivered
    twice collapse before the shuffle and only the kept columns cross the network. Rows sharing a digest have
    identical content, so any of them supplies the kept values.
    """
    keep = keep if keep is not None else content_columns(raw)
    carried = [c for c in keep if c != "id_vinculo"]
    return raw.groupBy(F.col("id_vinculo"), content_digest(raw).alias("__content")).agg(
        *[F.first(c).alias(c) for c in carried], F.count(F.lit(1)).alias("copies")
    ).select(*keep, "copies")


def latest_declaration(raw: DataFrame, files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep one row per ``id_vinculo``: latest ``landed_at`` of its file, then largest ``line_no``.

    Rows whose file is not listed rank as landed earliest. The choice is a ``max`` over a struct led by the
    ordering keys, which aggregates partially before the shuffle; ``keep``
    names the raw columns carried through it (all by default).
    """
    landed = files.select(F.col("file_path").alias("source_file"), "landed_at")
    keyed = raw.join(F.broadcast(landed), "source_file", "left")
    others = [c for c in (keep if keep is not None else raw.columns) if c not in ("id_vinculo", "line_no")]
    # Remaining ties are rows of the same file and line, which are exact copies.
    best = F.max(F.struct(F.col("landed_at"), F.col("line_no"), *[F.col(c) for c in others]))
    return (
        keyed.groupBy("id_vinculo")
        .agg(best.alias("best"))
        .select("id_vinculo", F.col("best.line_no").alias("line_no"), *[F.col(f"best.{c}").alias(c) for c in others])
    )
