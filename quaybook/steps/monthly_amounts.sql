SELECT year, month, rundvekt_tonn, forstehandsverdi_nok FROM monthly
