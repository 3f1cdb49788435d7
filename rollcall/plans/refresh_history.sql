-- Published master-attendance slices from 2023-08-14 to 2024-01-30.
SELECT * FROM ({mirror_tenant_endpoints})
WHERE endpoint = 'master-attendance' AND slice_date BETWEEN DATE '2023-08-14' AND DATE '2024-01-30'
