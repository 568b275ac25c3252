-- uses: product_pieces
SELECT * EXCLUDE (piece, is_item) FROM product_pieces WHERE is_item
