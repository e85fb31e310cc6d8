"""Column roles and the explicit schema of the raw monthly panel extract."""

from __future__ import annotations


from pyspark.sql import types as T

KEY = "ncodpers"
PERIOD = "fecha_dato"
LOADED_AT = "ingested_at"

# The 24 product ownership flags, in item-id order (item_id = position 0..23).
FLAG_COLUMNS = [
    "ind_ahor_fin_ult1", "ind_aval_fin_ult1", "ind_cco_fin_ult1", "ind_cder_fin_ult1",
    "ind_cno_fin_ult1", "ind_ctju_fin_ult1", "ind_ctma_fin_ult1", "ind_ctop_fin_ult1",
    "ind_ctpp_fin_ult1", "ind_deco_fin_ult1", "ind_deme_fin_ult1", "ind_dela_fin_ult1",
    "ind_ecue_fin_ult1", "ind_fond_fin_ult1", "ind_hip_fin_ult1", "ind_plan_fin_ult1",
    "ind_pres_fin_ult1", "ind_reca_fin_ult1", "ind_tjcr_fin_ult1", "ind_valo_fin_ult1",
    "ind_viv_fin_ult1", "ind_nomina_ult1", "ind_nom_pens_ult1", "ind_recibo_ult1",
]

# Customer attributes (predictors) of the extract, in file order, with types.
ATTRIBUTE_FIELDS = [
    ("ind_empleado", T.StringType()),
    ("pais_residencia", T.StringType()),
    ("sexo", T.StringType()),
    ("age", T.StringType()),
    ("fecha_alta", T.StringType()),
    ("ind_nuevo", T.StringType()),
    ("antiguedad", T.StringType()),
    ("indrel", T.DoubleType()),
    ("ult_fec_cli_1t", T.StringType()),
    ("indrel_1mes", T.StringType()),
    ("tiprel_1mes", T.StringType()),
    ("indresi", T.StringType()),
    ("indext", T.StringType()),
    ("conyuemp", T.StringType()),
    ("canal_entrada", T.StringType()),
    ("indfall", T.StringType()),
    ("tipodom", T.DoubleType()),
    ("cod_prov", T.IntegerType()),
    ("nomprov", T.StringType()),
    ("ind_actividad_cliente", T.DoubleType()),
    ("renta", T.DoubleType()),
    ("segmento", T.StringType()),
]
ATTRIBUTES = [name for name, _ in ATTRIBUTE_FIELDS]

PANEL_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField(PERIOD, T.StringType())]
    + [T.StructField(n, t) for n, t in ATTRIBUTE_FIELDS]
    + [T.StructField(f, T.IntegerType()) for f in FLAG_COLUMNS]
    + [T.StructField(LOADED_AT, T.TimestampType())]
)

ROSTER_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField(PERIOD, T.StringType())]
    + [T.StructField(n, t) for n, t in ATTRIBUTE_FIELDS]
)

N_ITEMS = len(FLAG_COLUMNS)
