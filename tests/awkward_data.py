"""A small dataset of edge cases. All people, orders and corrupt lines are synthetic test data."""

from __future__ import annotations

from datetime import date

from tests.support import build_landing_tables

LOWEST, HIGHEST = -(2**63), 2**63 - 1
JAN = date(2020, 1, 1)
FEB = date(2020, 2, 1)
MAR = date(2020, 3, 1)

CUSTOMERS = [
    (1, "K1", " Ann ", "Lee\t", "s", " f ", JAN),
    (1, "K1", "Ann", "Lee", "M", "Female", FEB),
    (1, "K1", "Ann", "Lee", "M", "Female", FEB),
    (2, "K2", "Bo", None, None, None, None),
    (2, "K1", "Bo", "Old", "S", "M", MAR),
    (3, "K3", "\U0001f600", "x", "S", "F", JAN),
    (3, "K3", "～", "x", "S", "F", JAN),
    (3, None, "A", "x", "S", "F", JAN),
    (4, "K3", "", " ", "", "x", JAN),
    (5, "  ", 'Qu"ote', "Com,ma", "m", "m", date(1, 1, 1)),
    (6, "  ", "Line\nbreak", "Re\r\nturn", "M", "M", date(9999, 12, 31)),
    (7, "", "n/a", "#hash", "S", None, JAN),
    (8, None, None, None, None, None, None),
    (HIGHEST, "K2", "Max", "Id", "S", "M", JAN),
    (LOWEST, "K9", "Min", "Id", "S", None, JAN),
    (None, "K1", "No", "Id", "S", "F", JAN),
    (None, None, None, None, None, None, None),
    (None, None, None, None, None, None, None),
]
PRODUCTS = [
    (1, "AA-BB-X1", "Tent", 10, "M ", JAN, date(2019, 1, 1)),
    (2, "AA-BB-X1", "Tent", None, " r", FEB, None),
    (2, "AA-BB-X1", "Tent", 0, "R", FEB, MAR),
    (2, "AA-BB-X1", "Tent", 0, "R", FEB, None),
    (None, "AA-BB-X1", "Tent ", 99, "T", FEB, None),
    (3, "CC-DD-X1", "Same number", -5, "S", MAR, None),
    (4, "AA-BB-X2", "Undated", 7, None, None, None),
    (5, "AA-BB-X2", "Dated", 8, "x", JAN, JAN),
    (6, "AA-BB", "Cut off", 1, "", JAN, None),
    (7, "", "No key", 1, "M", JAN, None),
    (HIGHEST, "ZZ-ZZ-X3", "No category", 3, "M", date(1582, 10, 10), None),
    (8, "ZZ-ZZ-X3", "No category", 4, "M", date(9999, 12, 31), None),
    (9, None, "Null key", 1, "M", JAN, None),
    (None, None, None, None, None, None, None),
    (None, None, None, None, None, None, None),
]
SALES = [
    ("A", "X1", 1, 20200115, 20200120, 20200125, 50, 2, 25),
    ("A", "X1", 1, 20200115, 20200120, 20200125, 50, 2, 25),
    ("A", "X2", 2, 20200116, 20200110, None, 50, 2, 0),
    ("B", "X1", 1, 20240229, 20240301, 20240229, 40, 2, -25),
    ("B", "x1", 1, 20230229, 20241301, 20240100, None, 2, None),
    ("C", "X3", 3, 10000101, 99991231, 15821010, 5, 2, None),
    ("C", "X3", 3, 99991231, 99991231, 99991231, -5, 2, None),
    ("D", "", 4, 0, -2021031, 202103151, 50, 0, None),
    ("", "X2", HIGHEST, 20210115, 20240101, 5489, 77, 2**40, 2**40),
    ("E", "X2", LOWEST, 20210116, LOWEST, HIGHEST, 9, 0, LOWEST),
    ("F", "X1", 20, 20240630, 20240701, 20240702, -30, -3, 10),
    ("G", "X9", 99, 20240701, 20240701, 20240702, 30, None, 10),
    ("H", "X1", 1, 20241001, 20241003, 20241002, 10, 1, 10),
    (None, "X1", 5, 20200415, 20200415, 20200415, 10, 1, 10),
    ("I", None, None, 20200715, 20200716, 20200717, 10, 1, 10),
    (None, None, None, None, None, None, None, None, None),
    (None, None, None, None, None, None, None, None, None),
    *(
        (f"S{n}", key, n % 3 + 1, 20210101 + n, None, None, 3, 1, 3)
        for n in range(11)
        for key in ("X1", "X2", "X3")
    ),
]
CATEGORIES = [
    ("AA_BB", "Shelter", "Tents", "Yes"),
    ("CC_DD", "Luggage", None, "no "),
    ("CC_DD", "Luggage", None, "no "),
    ("", "n/a", "", None),
    (None, "Unsorted", None, None),
]
DEMOGRAPHICS = [
    ("NASK1", date(1980, 2, 29), " male "),
    ("K2", date(2025, 1, 1), "F"),
    ("K2", date(2025, 1, 2), "FEMALE"),
    ("K3", date(1990, 1, 1), "M"),
    ("K3", date(1990, 1, 1), "M"),
    ("K3", date(1990, 1, 1), "u"),
    ("NAS", date(1, 1, 1), ""),
    ("NASNASK1", None, None),
    ("nasK9", JAN, "F"),
    (None, None, None),
]
LOCATIONS = [
    ("K-1", " US "),
    ("-K-3-", "DE"),
    ("K3", "DE"),
    ("K3", "de"),
    ("K9", " "),
    ("K–2", "México"),
    ("-", None),
    (None, "México"),
]

HEADER = "any header\r"
NEW_CUSTOMERS = [
    HEADER,
    "20,K20,Late,Buyer,S,F,2025-01-01\r",
    "1,K1,Tie,Wins,S,F,2020-02-01",
    ",K0,,,,,\r",
]
UPLOADS = [
    (1, "CRM/cust_info.csv", "2025-02-01 04:00:00", NEW_CUSTOMERS),
    (
        2,
        "CRM/cust_info.csv",
        "2025-02-01 04:00:00.000001",
        [HEADER, '-7,"K7, Sp ,a\rb,,,', "2,K2,Old,,,,2024-01-01"],
    ),
    (3, "CRM/cust_info.csv", "2025-02-03 01:00:00", NEW_CUSTOMERS),
    (
        4,
        "CRM/cust_info.csv",
        "2025-02-04 01:00:00",
        [
            HEADER,
            "9,K,A,B,S,F,2020-01-01\r",
            "+1,K,A,B,S,F,2020-01-01",
            "1234567890123456789,K,A,B,S,F,",
            "١,K,A,B,S,F,",
            "-,K,A,B,S,F,",
            "1 ,K,A,B,S,F,bad too",
            "1,K,A,B,S,F,2020-01-01\r\r",
            "1,K,A,B,S,F,0000-01-01",
            "1,K,A,B,S,F,2023-02-29",
            "1,K,A,B,S,F,2020-1-1",
            "1," + "k" * 26 + ",A,B,S,F,",
            "1," + "\U0001f600" * 25 + ",A,B,S,F,0001-01-01",
            "",
            "\r",
            "1,K,A,B,S,F,,",
        ],
    ),
    (
        6,
        "CRM/cust_info.csv",
        "2025-02-05 01:00:00",
        [HEADER, "007,K7,,,,,1582-10-10", "20,K20,Undated,,,,"],
    ),
    (
        5,
        "CRM/cust_info.csv",
        "2025-02-05 01:00:00",
        [HEADER, "21,K21,Replaced,At once,,,", "20,K20,Loses,,,,"],
    ),
    (
        7,
        "CRM/prd_info.csv",
        "2025-02-04 02:00:00",
        [
            HEADER,
            "10,AA-BB-X1,Back-dated,,M,2020-01-15,",
            "2,AA-BB-X1,Tent,0, r,2020-02-01,",
            "11,,Null key,1,,2020-02-01,",
        ],
    ),
    (
        8,
        "CRM/sales_details.csv",
        "2025-02-01 01:00:00",
        [
            HEADER,
            "F,X1,20,20250101,,,10,1,10",
            "N,X1,1,20250102,,,10,1,10",
            ",X1,5,20200415,,,1,1,1",
            ",,,,,,,,",
        ],
    ),
    (
        9,
        "CRM/sales_details.csv",
        "2025-02-05 02:00:00",
        [HEADER, *["N,X1,1,20200116,,,20,2,10"] * 2],
    ),
    (10, "ERP/LOC_A101.csv", "2025-02-01 01:00:00", []),
    (11, "ERP/LOC_A101.csv", "2025-02-02 01:00:00", []),
    (
        12,
        "ERP/LOC_A101.csv",
        "2025-02-03 01:00:00",
        [HEADER, "\ufeffK-20,\x00USA\r\r", ","],
    ),
    (13, "ERP/CUST_AZ12.csv", "2025-02-01 01:00:00", [HEADER]),
    (-14, "ERP/PX_CAT_G1V2.csv", "2025-02-06 23:00:00", [HEADER, "ZZ_ZZ,New,,No"]),
    (15, "ERP/loc_a101.csv", "2025-02-08 01:00:00", [HEADER, "stray"]),
    (HIGHEST, " CRM/cust_info.csv", "1969-12-31 05:00:00", [HEADER, "stray"]),
]

TABLES = {
    "crm_cust_info": CUSTOMERS,
    "crm_prd_info": PRODUCTS,
    "crm_sales_details": SALES,
    "erp_cat_g1v2": CATEGORIES,
    "erp_cust_az12": DEMOGRAPHICS,
    "erp_loc_a101": LOCATIONS,
    "nightly_sales": [*SALES[4:], *SALES[10:13]],
    **build_landing_tables(UPLOADS),
}
