WITH {{roles}}, {{links}}
SELECT * FROM links
