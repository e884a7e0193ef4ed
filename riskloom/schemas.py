"""Table names and schemas for the loan data.

Column names are lower case. Names that appear in data (CSV headers, request bodies, model
artifacts) are upper case.
"""

from __future__ import annotations

KEY = "sk_id_curr"
LABEL = "target"
LOAD_DATE = "loaded_on"

APPLICATIONS = "application_train"
BUREAU = "bureau"
PREVIOUS = "previous_application"
INSTALLMENTS = "installments_payments"
CREDIT_CARD = "credit_card_balance"
POS_CASH = "pos_cash_balance"
CSV_DELIVERIES = "csv_deliveries"
REQUESTS = "score_requests"

HISTORY_TABLES = (BUREAU, PREVIOUS, INSTALLMENTS, CREDIT_CARD, POS_CASH)
LOAN_TABLES = (APPLICATIONS, *HISTORY_TABLES)

# Sentinel value the source system writes to days_employed for unemployed applicants.
DAYS_EMPLOYED_SENTINEL = 365243

REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, sk_id_curr bigint, body string"
)

# Maps column names to Spark types, in column order.
TableSchema = dict[str, str]


def _columns_of_type(data_type: str, *names: str) -> TableSchema:
    return dict.fromkeys(names, data_type)


# Documented schemas of the six loan tables. Stored history tables also have a load date column.
TABLE_SCHEMAS: dict[str, TableSchema] = {
    APPLICATIONS: {
        KEY: "bigint",
        LABEL: "int",
        **_columns_of_type(
            "string",
            "name_contract_type",
            "code_gender",
            "flag_own_car",
            "flag_own_realty",
        ),
        "cnt_children": "bigint",
        **_columns_of_type(
            "double", "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"
        ),
        **_columns_of_type(
            "string", "name_type_suite", "name_income_type", "name_education_type"
        ),
        **_columns_of_type("string", "name_family_status", "name_housing_type"),
        "region_population_relative": "double",
        **_columns_of_type(
            "bigint",
            "days_birth",
            "days_employed",
            "days_registration",
            "days_id_publish",
        ),
        **_columns_of_type("int", "flag_mobil", "flag_emp_phone", "flag_work_phone"),
        **_columns_of_type("int", "flag_cont_mobile", "flag_phone", "flag_email"),
        **_columns_of_type(
            "bigint",
            "cnt_fam_members",
            "region_rating_client",
            "region_rating_client_w_city",
        ),
        "weekday_appr_process_start": "string",
        "hour_appr_process_start": "bigint",
        **{
            f"{first}_{area}_not_{second}_{area}": "int"
            for area in ("region", "city")
            for first, second in (("reg", "live"), ("reg", "work"), ("live", "work"))
        },
        "organization_type": "string",
        **_columns_of_type("double", "ext_source_2", "ext_source_3"),
        **_columns_of_type(
            "bigint", "obs_30_cnt_social_circle", "def_30_cnt_social_circle"
        ),
        **_columns_of_type(
            "bigint", "obs_60_cnt_social_circle", "def_60_cnt_social_circle"
        ),
        "days_last_phone_change": "bigint",
        **{f"flag_document_{number}": "int" for number in range(2, 22)},
        **{
            f"amt_req_credit_bureau_{period}": "bigint"
            for period in ("hour", "day", "week", "mon", "qrt", "year")
        },
        **_columns_of_type("double", "ext_source_1", "car_age_years"),
        **_columns_of_type("string", "job_family", "officer_note"),
    },
    BUREAU: {
        **_columns_of_type("bigint", KEY, "sk_id_bureau", "days_credit"),
        **_columns_of_type("double", "amt_credit_sum", "amt_credit_sum_debt"),
        "credit_status": "string",
    },
    PREVIOUS: {
        **_columns_of_type("bigint", KEY, "sk_id_prev"),
        **_columns_of_type("double", "amt_application", "cnt_payment"),
        "days_decision": "bigint",
        "contract_status": "string",
    },
    INSTALLMENTS: {
        **_columns_of_type("bigint", KEY, "sk_id_prev"),
        **_columns_of_type(
            "double",
            "days_instalment",
            "days_entry_payment",
            "amt_instalment",
            "amt_payment",
        ),
        "instalment_no": "int",
    },
    CREDIT_CARD: {
        **_columns_of_type("bigint", KEY, "sk_id_prev"),
        "months_balance": "int",
        **_columns_of_type("double", "amt_balance", "amt_drawings_current"),
        "sk_dpd": "bigint",
    },
    POS_CASH: {
        **_columns_of_type("bigint", KEY, "sk_id_prev"),
        "months_balance": "int",
        "sk_dpd": "bigint",
        "cnt_instalment_future": "double",
    },
}
