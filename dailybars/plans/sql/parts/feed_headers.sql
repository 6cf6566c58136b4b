SELECT file_key, column_position, width, cell AS column_name FROM feed_cells WHERE line_id IS NULL
