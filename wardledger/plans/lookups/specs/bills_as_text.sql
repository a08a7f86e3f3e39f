SELECT COLUMNS(*)::VARCHAR FROM billing
