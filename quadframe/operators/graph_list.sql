SELECT DISTINCT g FROM quads
