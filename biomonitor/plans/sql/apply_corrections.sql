SELECT * FROM substance_links WHERE parent_casrn IS NOT NULL AND parent_casrn <> '0-00-0'
