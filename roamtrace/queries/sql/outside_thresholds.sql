-- The strongest signal that still counts as outside, per access point and band.
SELECT ap_name, band, threshold::DOUBLE AS threshold
FROM (
    VALUES
        ('ap1', 2, 38.71), ('ap1', 5, 19.44), ('ap1', 6, 17.22),
        ('ap2', 6, 15.46),
        ('ap3', 5, 28.5), ('ap3', 6, 17.02),
        ('ap4', 2, 48.37), ('ap4', 5, 35.14), ('ap4', 6, 32.6),
        ('ap6', 5, 16.14), ('ap6', 6, 16.54),
        ('ap9', 2, 32.29), ('ap9', 5, 19.44), ('ap9', 6, 32.06)
) AS listed (ap_name, band, threshold)
