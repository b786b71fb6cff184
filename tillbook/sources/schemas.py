"""Explicit schemas for the raw inputs and stored tables. No reader uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields. The jobs validate required values."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *build_schema(**fields)])


_SALE_DETAIL_FIELDS = {
    "canal": TEXT,
    "tipo_pagamento": TEXT,
    "estado": TEXT,
    "cidade": TEXT,
    "produto": TEXT,
    "quantidade": INT,
    "valor_unitario": DOUBLE,
    "custo_unitario": DOUBLE,
    "categoria_produto": TEXT,
    "id_parceiro": TEXT,
    "id_cliente": TEXT,
    "genero_cliente": TEXT,
    "data_nascimento_cliente": TEXT,
    "feedback_cliente": TEXT,
    "status_entrega": TEXT,
    "cupom_utilizado": TEXT,
    "flag_primeira_compra": TEXT,
}
SALES_EXPORT_SCHEMA = build_schema(id_venda=TEXT, data=TEXT, **_SALE_DETAIL_FIELDS)
RAW_SALES_SCHEMA = extend_schema(SALES_EXPORT_SCHEMA, exportado_em=TIMESTAMP)
SALES_SCHEMA = build_schema(
    id_venda=TEXT,
    data=TIMESTAMP,
    ano=INT,
    mes=INT,
    **_SALE_DETAIL_FIELDS,
    flag_outlier_qtd=INT,
    receita=DOUBLE,
    custo=DOUBLE,
    margem=DOUBLE,
)
TARGETS_SCHEMA = build_schema(
    ano=INT, mes=INT, estado=TEXT, meta_faturamento_mensal=DOUBLE
)
FEEDBACK_LABELS_SCHEMA = build_schema(
    label_id=LONG,
    labelled_on=DATE,
    feedback_cliente=TEXT,
    is_complaint=BooleanType(),
    themes=ArrayType(TEXT),
)

PAYMENTS_SCHEMA = build_schema(
    cpf_cliente=TEXT,
    id_contrato=TEXT,
    data_pagamento=TIMESTAMP,
    data_vencimento=TEXT,
    valor_pago=DOUBLE,
)
PAYMENT_COLUMNS = tuple(PAYMENTS_SCHEMA.names)
RAW_PAYMENTS_SCHEMA = build_schema(
    row_id=LONG, run_date=DATE, **dict.fromkeys(PAYMENT_COLUMNS, TEXT), observacao=TEXT
)
PAYMENT_FILES_SCHEMA = build_schema(
    run_date=DATE, received_at=TIMESTAMP, header=ArrayType(TEXT)
)
CONTRACT_SCHEDULE_SCHEMA = build_schema(
    instalment_id=LONG,
    id_contrato=TEXT,
    data_vencimento=DATE,
    valor_devido=DOUBLE,
    data_fim=DATE,
)

USER_SCHEMA = build_schema(
    id=LONG,
    firstName=TEXT,
    lastName=TEXT,
    age=INT,
    gender=TEXT,
    email=TEXT,
    phone=TEXT,
    username=TEXT,
    birthDate=TEXT,
    university=TEXT,
    address=build_schema(
        address=TEXT,
        city=TEXT,
        state=TEXT,
        stateCode=TEXT,
        postalCode=TEXT,
        country=TEXT,
        coordinates=build_schema(lat=DOUBLE, lng=DOUBLE),
    ),
    company=build_schema(
        department=TEXT,
        name=TEXT,
        title=TEXT,
        address=build_schema(city=TEXT, state=TEXT, country=TEXT),
    ),
    bank=build_schema(cardExpire=TEXT, cardNumber=TEXT, cardType=TEXT, currency=TEXT),
)
USER_PAGES_SCHEMA = build_schema(
    page_id=LONG,
    source_id=LONG,
    extraction_id=LONG,
    fetched_at=TIMESTAMP,
    page_skip=LONG,
    http_status=INT,
    body=TEXT,
)
INDICATORS_SCHEMA = build_schema(nm_indicador=TEXT, vlr_indicador=DOUBLE)

RAW_TABLE_SCHEMAS = {
    "raw_sales": RAW_SALES_SCHEMA,
    "raw_targets": TARGETS_SCHEMA,
    "feedback_labels": FEEDBACK_LABELS_SCHEMA,
    "raw_payments": RAW_PAYMENTS_SCHEMA,
    "payment_files": PAYMENT_FILES_SCHEMA,
    "contract_schedule": CONTRACT_SCHEDULE_SCHEMA,
    "user_docs": USER_SCHEMA,
    "user_pages": USER_PAGES_SCHEMA,
}
