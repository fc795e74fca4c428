WITH {{roles}}, {{links}}
SELECT * FROM l_dir
