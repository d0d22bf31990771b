"""Header name cleaning, step by step and end to end."""

import pytest

from lakeforge.functions.names import clean_name, clean_names, sanitize_columns, sanitize_name, snake_case_columns


@pytest.mark.parametrize(
    "raw,once,none",
    [
        ("Vl Remun Média (SM)", "vl_remun_media_sm", "vl_remun_media__sm"),
        ("Vl Rem Março SC", "vl_rem_marco_sc", "vl_rem_marco_sc"),
        ("Setor 2.0 Classe", "setor_2_0_classe", "setor_2_0_classe"),
        ("a - b", "a__b", "a___b"),
        ("Nº Dias", "no_dias", "no_dias"),
        ("Straße", "straße", "straße"),
        ("VÍNCULO ATIVO 31/12", "vinculo_ativo_31_12", "vinculo_ativo_31_12"),
        ("Mês Desligamento ", "mes_desligamento", "mes_desligamento"),
        ("Sobre Nome", "sobre_nome", "sobre_nome"),
        ("Sobre.Nome", "sobre_nome", "sobre_nome"),
    ],
)
def test_clean_name_variants(raw, once, none):
    assert clean_name(raw, "once") == once
    assert clean_name(raw, "none") == none


def test_sanitize_steps():
    assert sanitize_name("  sobre_nome  ") == "sobre_nome"
    assert sanitize_name("sobre@nome") == "sobre_nome"
    assert sanitize_name("_sobre_nome_") == "sobre_nome"
    assert sanitize_name("média_mês") == "media_mes"


def test_second_pass_can_change_a_name():
    assert clean_name(clean_name("a - b")) == "a_b"


def test_case_and_padding_do_not_matter():
    assert clean_name("MUNICÍPIO") == clean_name(" Município ") == "municipio"


def test_empty_and_colliding_names_raise():
    with pytest.raises(ValueError):
        clean_names(["(%)"])
    with pytest.raises(ValueError):
        clean_names(["Mês", "Mes"])


def test_unknown_collapse_mode():
    with pytest.raises(ValueError):
        clean_name("a", "twice")


def test_renaming_passes_over_a_table(spark):
    df = spark.createDataFrame([(1, 2)], "`Vl Remun Média (SM)` int, `Setor 2.0` int")
    assert snake_case_columns(df).columns == ["vl_remun_média_(sm)", "setor_2_0"]
    assert sanitize_columns(snake_case_columns(df)).columns == ["vl_remun_media_sm", "setor_2_0"]
    with pytest.raises(ValueError):
        sanitize_columns(df.toDF("mês", "mes"))
