"""Scalar Column functions: hire times, text rules and JSON kinds."""

from hiremill.functions.datetime import (backup_datetime_ok, format_hire_datetime, hire_quarter,
                                         hire_year, parse_backup_datetime, parse_hire_datetime,
                                         year_window)
from hiremill.functions.json import as_object, int_value, json_kind, string_value
from hiremill.functions.text import (int_field_ok, name_normal_form, null_if_token, over_length,
                                     parse_int_field)

__all__ = [
    "as_object", "backup_datetime_ok", "format_hire_datetime", "hire_quarter", "hire_year",
    "int_field_ok", "int_value", "json_kind", "name_normal_form", "null_if_token", "over_length",
    "parse_backup_datetime", "parse_hire_datetime", "parse_int_field", "string_value", "year_window",
]
