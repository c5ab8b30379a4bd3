-- The service modules.
SELECT *
FROM (
    VALUES (1, 'FIELD_SERVICE', 'Service work at a customer''s site'),
           (2, 'DEPOT_REPAIR', 'Repairs in the group''s workshops'),
           (3, 'MANUFACTURING', 'Work on a production order'),
           (4, 'GENERAL_LEAVE', 'Leave and other time that isn''t productive'),
           (-1, 'UNKNOWN', 'Missing or not recognised')
) modules(service_module_key, service_module_code, module_description)
