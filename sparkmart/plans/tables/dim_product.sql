SELECT md5(product_id::VARCHAR) AS product_key, product_id, product_name, category_code,
    category_label, is_prescription_required, price
FROM products LEFT JOIN product_categories USING (category_code)
