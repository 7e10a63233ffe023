SELECT dump_name, line_id, attr_name, attr_value FROM attributes
