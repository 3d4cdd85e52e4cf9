"""Input table schemas and mappings from raw to curated column names."""

from __future__ import annotations

from typing import NamedTuple

from doorplate.functions.geometry import RINGS_TYPE


class Field(NamedTuple):
    raw_name: str
    raw_type: str
    curated_name: str


# The fields of a county's address-point export, in order.
POINT_FIELDS = (
    Field("objectid", "bigint", "id"),
    Field("addressid", "string", "address_id"),
    Field("addrnopref", "string", "address_number_prefix"),
    Field("addrno", "bigint", "address_number"),
    Field("addrnosuff", "string", "address_number_suffix"),
    Field("addrnosep", "string", "address_number_separator"),
    Field("addrnocom", "string", "address_number_common"),
    Field("stnameprd", "string", "stnameprd"),
    Field("stnameprm", "string", "stnameprm"),
    Field("stnameprt", "string", "stnameprt"),
    Field("stname", "string", "street_name"),
    Field("stnamepot", "string", "stnamepot"),
    Field("stnamepod", "string", "stnamepod"),
    Field("stnamepom", "string", "stnamepom"),
    Field("stnamecom", "string", "stnamecom"),
    Field("subaddtype", "string", "subaddress_type"),
    Field("subaddid", "string", "subaddress_id"),
    Field("subaddelem", "string", "subaddelem"),
    Field("subaddcom", "string", "subaddcom"),
    Field("lndmrkname", "string", "landmark_name"),
    Field("placename", "string", "place_name"),
    Field("uspspn", "string", "usps_place_name"),
    Field("uspspngnis", "bigint", "gnis_place_id"),
    Field("uspsst", "string", "usps_state"),
    Field("zip5", "string", "zipcode"),
    Field("gnismuni", "bigint", "gnis_municipality_id"),
    Field("gnistwp", "bigint", "gnis_township_id"),
    Field("gniscnty", "bigint", "gnis_county_id"),
    Field("gnisstate", "bigint", "gnis_state_id"),
    Field("uspsboxtyp", "string", "usps_box_type"),
    Field("uspsboxid", "string", "usps_box_id"),
    Field("uspsbox", "string", "usps_box"),
    Field("addrdeliv", "string", "delivery_address"),
    Field("cmpaddabrv", "string", "complete_street_address"),
    Field("addrlastli", "string", "city_state_zipcode"),
    Field("xposition", "double", "x_coordinate"),
    Field("yposition", "double", "y_coordinate"),
    Field("longitude", "string", "longitude"),
    Field("latitude", "string", "latitude"),
    Field("usgridcord", "string", "usng_address"),
    Field("pinsource", "string", "pin_source"),
    Field("pin", "string", "pin"),
    Field("anomaly", "string", "anomaly"),
    Field("coordaccu", "string", "coordinate_accuracy"),
    Field("univrsldt", "date", "univrsldt"),
    Field("editor", "string", "editor"),
    Field("edittime", "date", "edit_time"),
    Field("edittype", "string", "edit_type"),
    Field("pwaeditor", "string", "pwaeditor"),
    Field("pwaedtdate", "date", "pwaedtdate"),
    Field("pwa_commen", "string", "edit_comment"),
    Field("pwa_status", "string", "pwa_status"),
    Field("geocode_mu", "string", "geocode_municipality"),
    Field("document_s", "string", "document_s"),
    Field("comment", "string", "comment"),
)

# The attributes of a building-footprint shapefile, in order.
FOOTPRINT_FIELDS = (
    Field("objectid", "bigint", "id"),
    Field("bldg_id", "double", "building_id"),
    Field("bldg_statu", "string", "building_status"),
    Field("f_add1", "double", "from_address"),
    Field("t_add1", "double", "to_address"),
    Field("pre_dir1", "string", "street_direction"),
    Field("st_name1", "string", "street_name"),
    Field("st_type1", "string", "street_type"),
    Field("unit_name", "string", "unit_name"),
    Field("non_standa", "string", "non_standard"),
    Field("bldg_name1", "string", "building_name_1"),
    Field("bldg_name2", "string", "building_name_2"),
    Field("comments", "string", "comments"),
    Field("stories", "double", "stories"),
    Field("orig_bldg_", "double", "original_building_id"),
    Field("footprint_", "string", "footprint_source"),
    Field("create_use", "string", "create_user"),
    Field("bldg_creat", "timestamp_ntz", "building_creation_date"),
    Field("bldg_activ", "timestamp_ntz", "building_active_date"),
    Field("bldg_end_d", "timestamp_ntz", "building_end_date"),
    Field("demolished", "timestamp_ntz", "demolished_date"),
    Field("edit_date", "timestamp_ntz", "edit_date"),
    Field("edit_useri", "string", "edit_user_id"),
    Field("edit_sourc", "string", "edit_source"),
    Field("qc_date", "timestamp_ntz", "qc_date"),
    Field("qc_userid", "string", "qc_userid"),
    Field("qc_source", "string", "qc_source"),
    Field("x_coord", "double", "x_coordinate"),
    Field("y_coord", "double", "y_coordinate"),
    Field("harris_str", "string", "harris_str"),
    Field("no_of_unit", "double", "number_of_units"),
    Field("no_stories", "double", "number_of_stories"),
    Field("year_built", "double", "year_built"),
    Field("bldg_sq_fo", "double", "building_square_footage"),
    Field("bldg_condi", "string", "building_condition"),
    Field("condition_", "timestamp_ntz", "condition_date"),
    Field("vacancy_st", "string", "vacancy_status"),
    Field("label_hous", "string", "label_house"),
    Field("suf_dir1", "string", "street_suffix"),
    Field("shape_area", "double", "shape_area"),
    Field("shape_len", "double", "shape_len"),
)

POINT_TYPES = {field.raw_name: field.raw_type for field in POINT_FIELDS}
FOOTPRINT_TYPES = {field.raw_name: field.raw_type for field in FOOTPRINT_FIELDS}

FILING_ADDRESS_FIELDS = ("house_no", "street", "unit_no", "city", "state_code", "zip")

_ARCHIVES_SCHEMA = "archive_id bigint, region_name string, file_name string, fetched_at timestamp_ntz, payload binary"
_POINTS_SCHEMA = ", ".join(map(" ".join, POINT_TYPES.items()))
_JOBS_SCHEMA = "job_id bigint, job_name string, key_field string, address_fields array<string>, field_delimiter string"

TABLE_SCHEMAS = {
    "address_points": _POINTS_SCHEMA,
    "address_terms": "term string, kind string, standard string",
    "building_shapes": ", ".join(
        map(" ".join, {**FOOTPRINT_TYPES, "rings": RINGS_TYPE}.items())
    ),
    "filings": (
        "filing_id bigint, filer_id bigint, house_no string, street string, unit_no string, city string, "
        "state_code string, zip string, parcel_no string, doc_kind string, amount string, fee string, "
        "exempt string, verified string, filed_on string, recorded_at string, closed_at string, spare string, "
        "remarks string, address_id string, match_confidence double"
    ),
    "geocode_requests": "request_id bigint, received_at timestamp_ntz, caller string, address string",
    "grid_points": _POINTS_SCHEMA,
    "label_files": "file_id bigint, saved_at timestamp_ntz, payload string",
    "labelled_pairs": "pair_id bigint, round_no int, messy_address string, canonical_address string, is_match boolean",
    "legacy_files": "file_id bigint, job_id bigint, file_name string, payload binary",
    "legacy_jobs": f"{_JOBS_SCHEMA}, quote_char string, text_encoding string",
    "point_archives": _ARCHIVES_SCHEMA,
    "shape_archives": _ARCHIVES_SCHEMA,
    "upload_files": "file_id bigint, job_id bigint, file_name string, payload string",
    "upload_jobs": _JOBS_SCHEMA,
}
