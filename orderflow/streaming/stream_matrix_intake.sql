-- uses: matrix_orders
SELECT * FROM matrix_orders
