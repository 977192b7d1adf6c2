"""Gold column comments and dimension schemas. The comments are published with the views and shown by ``DESCRIBE``."""

COLUMN_COMMENTS = {
    "dim_customers": {
        "customer_key": "Counts the rows from 1 in order of customer id. May change when silver does.",
        "customer_id": "The CRM's id. Repeats if the ERP lists the customer more than once.",
        "customer_number": "The number that links the CRM with the ERP.",
        "first_name": "From the newest CRM record, without outer spaces.",
        "last_name": "From the newest CRM record, without outer spaces.",
        "country": "From the ERP: n/a if left blank there, null if the customer is not listed.",
        "marital_status": "Single, Married or n/a.",
        "gender": "Female, Male or n/a. The ERP is asked only if the CRM does not know.",
        "birthdate": "From the ERP; null if unknown or in the future.",
        "create_date": "When the newest CRM record was made.",
    },
    "dim_products": {
        "product_key": "Counts the rows from 1 by start date and product number. May change when silver does.",
        "product_id": "The CRM's id of the current version.",
        "product_number": "What order lines call the product. Repeats if several versions are current.",
        "product_name": "As the CRM spells it.",
        "category_id": "The start of the CRM's product key, spelled as in the ERP.",
        "category": "From the ERP; null if it lacks the category id.",
        "subcategory": "From the ERP; null if it lacks the category id.",
        "maintenance": "Yes if products of the subcategory need upkeep, No if not.",
        "cost": "Per unit, in whole currency units; 0 if unknown.",
        "product_line": "Mountain, Road, Touring, Other Sales or n/a.",
        "start_date": "The first day of the current version.",
    },
    "fact_sales": {
        "order_number": "Shared by the lines of one order.",
        "product_key": "Leads to dim_products; null for an unknown product.",
        "customer_key": "Leads to dim_customers; null for an unknown buyer.",
        "order_date": "Null unless the source gave a real date.",
        "shipping_date": "Null unless the source gave a real date.",
        "due_date": "When payment is due; null unless the source gave a real date.",
        "sales_amount": "Quantity times unit price where both are known, else the stated amount if positive.",
        "quantity": "Units, as stated; negative for returns.",
        "price": "Per unit, in whole currency units; worked out from the stated amount unless positive.",
    },
}

DIMENSION_SCHEMAS = {
    "dim_customers": """
        customer_key bigint, customer_id bigint, customer_number string, first_name string, last_name string,
        country string, marital_status string, gender string, birthdate date, create_date date""",
    "dim_products": """
        product_key bigint, product_id bigint, product_number string, product_name string, category_id string,
        category string, subcategory string, maintenance string, cost bigint, product_line string, start_date date""",
}
