-- The columns of the gold views, with their types.
SELECT *
FROM (VALUES
    ('dim_customers',
     ['customer_key', 'customer_id', 'customer_number', 'first_name', 'last_name', 'country', 'marital_status',
      'gender', 'birthdate', 'create_date'],
     ['bigint', 'bigint', 'string', 'string', 'string', 'string', 'string', 'string', 'date', 'date']),
    ('dim_products',
     ['product_key', 'product_id', 'product_number', 'product_name', 'category_id', 'category', 'subcategory',
      'maintenance', 'cost', 'product_line', 'start_date'],
     ['bigint', 'bigint', 'string', 'string', 'string', 'string', 'string', 'string', 'bigint', 'string', 'date']),
    ('fact_sales',
     ['order_number', 'product_key', 'customer_key', 'order_date', 'shipping_date', 'due_date', 'sales_amount',
      'quantity', 'price'],
     ['string', 'bigint', 'bigint', 'date', 'date', 'date', 'bigint', 'bigint', 'bigint'])
) layouts (table_name, names, kinds)
